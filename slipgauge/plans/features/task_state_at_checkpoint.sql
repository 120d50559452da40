WITH last_save AS (
    SELECT task.id AS task_id, save.*
    FROM ${checkpoint_tasks} AS task
    JOIN tasks_task_history AS save
        ON save.history_relation_id = task.id AND epoch_us(save.history_date) <= epoch_us(task.prediction_date)
    QUALIFY row_number() OVER (PARTITION BY task.id ORDER BY save.history_date DESC, save.history_id DESC) = 1
)
SELECT
    task.id AS task_id,
    task.prediction_date,
    CASE last_save.history_type = '-' WHEN true THEN 'deleted' WHEN false THEN 'present' ELSE 'unsaved' END
        AS record_state,
    save.status AS saved_status,
    save.end_date AS saved_end_date,
    save.position_id AS saved_position_id,
    (SELECT min(actual_start_date) FROM tasks_task_history_start WHERE history_id = save.history_id)
        AS saved_actual_start_date,
    CAST(task.end_date - save.end_date AS INTEGER) AS deadline_shift_days,
    if(record_state = 'present', save.position_id IS DISTINCT FROM task.position_id, NULL) AS reassigned_since
FROM ${checkpoint_tasks} AS task
LEFT JOIN last_save ON last_save.task_id = task.id
LEFT JOIN (FROM last_save WHERE history_type <> '-') AS save ON save.task_id = task.id
