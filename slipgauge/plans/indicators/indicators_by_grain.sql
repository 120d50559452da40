-- Every indicator for the organisation and for each department, position and employee.
SELECT
    grain,
    group_name,
    count(id) AS total_tasks,
    count(*) FILTER (completed) AS completed_tasks,
    count(*) FILTER (NOT completed) AS active_tasks,
    count(*) FILTER (overdue) AS overdue_tasks,
    count(*) FILTER (is_planned) AS planned_tasks,
    count(*) FILTER (NOT is_planned) AS unplanned_tasks,
    floor(1000 * completed_tasks / nullif(total_tasks, 0) + 0.5) / 10 AS completion_rate,
    floor(1000 * overdue_tasks / nullif(total_tasks, 0) + 0.5) / 10 AS overdue_rate,
    floor(1000 * unplanned_tasks / nullif(total_tasks, 0) + 0.5) / 10 AS pct_unplanned,
    floor(1000 * count(*) FILTER (is_overdue IS DISTINCT FROM overdue) / nullif(total_tasks, 0) + 0.5) / 10
        AS pct_incorrect_stored_overdue,
    floor(1000 * count(*) FILTER (completed AND NOT overdue) / nullif(completed_tasks, 0) + 0.5) / 10
        AS on_time_completion_rate,
    floor(10 * sum(delay) FILTER (delay > 0) / count(*) FILTER (delay > 0) + 0.5) / 10 AS avg_delay_days,
    CAST(sum(weight) AS DECIMAL(22, 2)) AS total_weight,
    count(DISTINCT position_id) AS positions
FROM (
    SELECT
        unnest(['organisation', 'department', 'position', 'employee']) AS grain,
        unnest(['all', department_name, position_name, employee_id]) AS group_name,
        *
    FROM ${placed_tasks}
    UNION ALL BY NAME
    SELECT 'organisation' AS grain, 'all' AS group_name
)
WHERE group_name IS NOT NULL
GROUP BY grain, group_name
