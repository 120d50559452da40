SELECT
    task.id AS task_id,
    count(DISTINCT child.id) AS num_subtasks,
    count(DISTINCT child.id) FILTER (child.status = 'completed') AS num_completed_subtasks,
    floor(1000 * num_completed_subtasks / nullif(num_subtasks, 0) + 0.5) / 1000 AS subtask_completion_pct
FROM tasks_task AS task
LEFT JOIN tasks_sub_task AS child ON child.task_id = task.id
GROUP BY task.id
