SELECT
    history_relation_id AS task_id,
    count(*) AS num_revisions,
    any_value(num_revisions_before_pred) AS num_revisions_before_pred,
    max(history_date) AS last_change
FROM tasks_task_history
LEFT JOIN ${revisions_before_prediction} AS eligible ON eligible.task_id = history_relation_id
WHERE history_relation_id IS NOT NULL
GROUP BY history_relation_id
