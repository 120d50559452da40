SELECT history_relation_id AS task_id, status, end_date, position_id, history_date, history_id
FROM ${last_saves}
WHERE history_type <> '-'
