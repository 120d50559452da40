WITH due AS (
    SELECT department_name, CAST(date_trunc('month', end_date) AS DATE) AS due_month, overdue
    FROM ${placed_tasks}
)
SELECT
    shown.department_name,
    shown.due_month,
    count(*) FILTER (due.due_month = shown.due_month) AS due_tasks,
    count(*) FILTER (due.due_month = shown.due_month AND overdue) AS overdue_tasks,
    floor(1000 * overdue_tasks / due_tasks + 0.5) / 10 AS overdue_rate,
    floor(1000 * count(*) FILTER (overdue) / count(*) + 0.5) / 10 AS overdue_rate_3m
FROM (SELECT DISTINCT department_name, due_month FROM due) AS shown
JOIN due
    ON due.department_name = shown.department_name AND date_diff('month', due.due_month, shown.due_month) IN (0, 1, 2)
GROUP BY shown.department_name, shown.due_month
