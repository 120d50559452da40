WITH post AS (SELECT DISTINCT id AS position_id, user_id FROM basedata_position),
unfinished AS (SELECT * FROM ${labelled_tasks} JOIN post USING (position_id) WHERE completed IS NOT TRUE)
SELECT
    task.id AS task_id,
    post.user_id AS employee_id,
    task.prediction_date,
    if(post.user_id IS NULL, NULL, count(other.id)) AS employee_active_workload
FROM ${checkpoint_tasks} AS task
LEFT JOIN post USING (position_id)
LEFT JOIN unfinished AS other
    ON other.user_id = post.user_id
    AND other.id <> task.id
    AND task.prediction_date BETWEEN other.start_date AND other.end_date
GROUP BY task.id, post.user_id, task.prediction_date
