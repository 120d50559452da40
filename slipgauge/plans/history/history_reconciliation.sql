SELECT DISTINCT *
FROM (
    SELECT
        coalesce(task.id, save.history_relation_id) AS task_id,
        unnest(CASE
            WHEN save.history_id IS NULL THEN ['no_history']
            WHEN task.id IS NULL THEN [if(save.history_type <> '-', 'missing_task', NULL)]
            WHEN save.history_type = '-' THEN ['deleted_but_present']
            ELSE [
                if(save.status IS DISTINCT FROM task.status, 'status_differs', NULL),
                if(save.end_date IS DISTINCT FROM task.end_date, 'end_date_differs', NULL),
                if(save.position_id IS DISTINCT FROM task.position_id, 'position_differs', NULL)
            ]
        END) AS finding
    FROM tasks_task AS task
    FULL JOIN ${last_saves} AS save ON save.history_relation_id = task.id
)
WHERE finding IS NOT NULL
