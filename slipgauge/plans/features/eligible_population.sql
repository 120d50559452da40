SELECT
    id AS task_id,
    start_date AS planned_start_date,
    end_date AS planned_end_date,
    prediction_date,
    CAST(end_date - start_date AS INTEGER) AS planned_duration_days,
    CAST(end_date - prediction_date AS INTEGER) AS days_remaining_at_pred,
    nullif(start_state, 'unknown') = 'late' AS started_late,
    start_state AS started_late_cat
FROM ${checkpoint_tasks}
