SELECT
    department_name,
    count(*) AS total_tasks,
    count(*) FILTER (on_fallback) AS fallback_tasks,
    count(*) - count(actual_start_date) AS no_actual_start,
    count(*) FILTER (is_overdue <> overdue) AS stored_flag_wrong,
    floor(1000 * count(*) FILTER (is_overdue) / total_tasks + 0.5) / 10 AS stored_overdue_rate,
    floor(1000 * count(*) FILTER (overdue) / total_tasks + 0.5) / 10 AS overdue_rate,
    floor(1000 * count(*) FILTER (overdue AND NOT on_fallback) / nullif(total_tasks - fallback_tasks, 0) + 0.5) / 10
        AS overdue_rate_real_dates
FROM ${placed_tasks}
GROUP BY department_name
