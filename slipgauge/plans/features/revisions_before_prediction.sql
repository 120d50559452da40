SELECT
    id AS task_id,
    prediction_date,
    (
        SELECT count(*)
        FROM tasks_task_history
        WHERE history_relation_id = task.id AND epoch_us(history_date) <= epoch_us(task.prediction_date)
    ) AS num_revisions_before_pred
FROM ${checkpoint_tasks} AS task
