WITH family AS (
    SELECT parent, child FROM tasks_task AS parent JOIN tasks_sub_task AS child ON child.task_id = parent.id
)
SELECT 'completed_task_incomplete_subtasks' AS rule, parent.id AS record_id, parent.id AS task_id
FROM family
WHERE parent.status = 'completed' AND child.status <> 'completed'
UNION
SELECT 'subtask_outside_parent_range', child.id, parent.id
FROM family
WHERE child.start_date < parent.start_date OR child.end_date > parent.end_date
UNION
SELECT 'task_invalid_major_activity', task.id, task.id
FROM tasks_task AS task
ANTI JOIN tasks_major_activity AS activity ON activity.id = task.major_activity_id
UNION
SELECT 'orphaned_subtasks', child.id, child.task_id
FROM tasks_sub_task AS child
ANTI JOIN tasks_task AS task ON task.id = child.task_id
WHERE child.task_id IS NOT NULL
