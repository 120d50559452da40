SELECT
    task_id,
    count(DISTINCT id) AS num_subtasks,
    count(DISTINCT id) FILTER (status = 'completed') AS num_completed_subtasks,
    floor(1000 * num_completed_subtasks / num_subtasks + 0.5) / 1000 AS subtask_completion_pct
FROM tasks_sub_task
WHERE task_id IS NOT NULL
GROUP BY task_id
