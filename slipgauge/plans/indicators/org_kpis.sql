SELECT
    total_tasks, completed_tasks, active_tasks, overdue_tasks, planned_tasks, unplanned_tasks,
    completion_rate, on_time_completion_rate, pct_incorrect_stored_overdue, avg_delay_days
FROM ${indicators_by_grain}
WHERE grain = 'organisation'
