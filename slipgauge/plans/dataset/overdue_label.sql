SELECT
    id AS task_id,
    overdue AS calculated_overdue,
    if(on_fallback, 'fallback_used', 'real_date') AS date_source,
    is_overdue AS stored_overdue
FROM ${labelled_tasks}
