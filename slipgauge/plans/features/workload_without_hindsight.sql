-- Every task and every position is looked at afresh on every checkpoint day.
WITH days AS (SELECT DISTINCT prediction_date AS day FROM ${checkpoint_tasks}),
post AS (
    SELECT day AS prediction_date, history_relation_id AS position_id, user_id
    FROM days JOIN basedata_position_history ON epoch_us(history_date) <= epoch_us(day)
    WINDOW latest_first AS (PARTITION BY days.day, history_relation_id ORDER BY history_date DESC, history_id DESC)
    QUALIFY row_number() OVER latest_first = 1 AND history_type <> '-'
),
unfinished AS (
    SELECT day AS prediction_date, history_relation_id AS id, position_id, end_date
    FROM days JOIN tasks_task_history ON epoch_us(history_date) <= epoch_us(day)
    WINDOW latest_first AS (PARTITION BY days.day, history_relation_id ORDER BY history_date DESC, history_id DESC)
    QUALIFY row_number() OVER latest_first = 1 AND history_type <> '-' AND status IS DISTINCT FROM 'completed'
),
other AS (
    FROM unfinished
    JOIN post USING (prediction_date, position_id)
    LEFT JOIN (SELECT DISTINCT id, start_date FROM tasks_task) USING (id)
)
SELECT
    task.task_id,
    post.user_id AS employee_id,
    task.prediction_date,
    if(post.user_id IS NULL, NULL, count(other.id)) AS open_tasks,
    if(post.user_id IS NULL, NULL, count(other.id) FILTER (task.prediction_date BETWEEN start_date AND end_date))
        AS scheduled_tasks,
    if(post.user_id IS NULL, NULL, count(other.id) FILTER (end_date < task.prediction_date)) AS past_due_tasks
FROM ${task_state_at_checkpoint} AS task
LEFT JOIN post ON post.prediction_date = task.prediction_date AND post.position_id = task.saved_position_id
LEFT JOIN other
    ON other.prediction_date = task.prediction_date AND other.user_id = post.user_id AND other.id <> task.task_id
GROUP BY task.task_id, post.user_id, task.prediction_date
