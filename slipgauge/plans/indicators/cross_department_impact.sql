SELECT
    department_name,
    derived_from_cross_department_assignment_id IS NOT NULL AS is_cross_department,
    count(*) AS total_tasks,
    count(*) FILTER (overdue) AS overdue_tasks,
    floor(1000 * overdue_tasks / total_tasks + 0.5) / 10 AS overdue_rate,
    floor(10 * sum(delay) FILTER (delay > 0) / count(*) FILTER (delay > 0) + 0.5) / 10 AS avg_delay_days
FROM ${placed_tasks}
WHERE department_name IS NOT NULL
GROUP BY department_name, is_cross_department
