SELECT
    group_name AS department_name, total_tasks, completed_tasks, active_tasks, overdue_tasks, unplanned_tasks,
    completion_rate, overdue_rate, on_time_completion_rate, pct_unplanned
FROM ${indicators_by_grain}
WHERE grain = 'department'
