-- Each task's last history row.
SELECT *
FROM tasks_task_history
WHERE history_relation_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY history_relation_id ORDER BY history_date DESC, history_id DESC) = 1
