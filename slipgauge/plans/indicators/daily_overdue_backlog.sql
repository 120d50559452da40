SELECT
    department_name,
    end_date + CAST(days_late AS INTEGER) AS backlog_date,
    count(*) AS backlog_tasks,
    count(*) FILTER (days_late = 1) AS newly_overdue
FROM (SELECT *, unnest(generate_series(1, judged_on - end_date)) AS days_late FROM ${placed_tasks})
WHERE department_name IS NOT NULL AND backlog_date <= DATE '2026-07-01'
GROUP BY department_name, backlog_date
