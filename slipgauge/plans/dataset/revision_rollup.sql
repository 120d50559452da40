SELECT DISTINCT
    task.id AS task_id,
    (SELECT count(*) FROM tasks_task_history WHERE history_relation_id = task.id) AS num_revisions
FROM tasks_task AS task
