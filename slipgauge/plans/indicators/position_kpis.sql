SELECT
    group_name AS position_name, total_tasks AS assigned_tasks, completed_tasks, active_tasks, overdue_tasks,
    completion_rate, overdue_rate, on_time_completion_rate, total_weight AS total_assigned_weight
FROM ${indicators_by_grain}
WHERE grain = 'position'
