SELECT
    if(weight IS NULL, 'missing', if(weight = 0, 'zero', 'set')) AS weight_kind,
    count(*) AS tasks,
    avg(end_date - start_date) AS mean_planned_days,
    floor(1000 * count(*) FILTER (overdue) / tasks + 0.5) / 10 AS overdue_rate,
    floor(1000 * (tasks - count(actual_start_date)) / tasks + 0.5) / 10 AS pct_no_actual_start
FROM ${labelled_tasks}
GROUP BY weight_kind
