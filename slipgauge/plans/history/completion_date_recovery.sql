SELECT
    task.id AS task_id,
    if(on_fallback, 'fallback_used', 'real_date') AS date_source,
    judged_on AS label_end_date,
    CAST(make_timestamp(epoch_us(valid_from)) AS DATE) AS logged_end_date,
    CAST(label_end_date - logged_end_date AS INTEGER) AS gap_days,
    overdue AS calculated_overdue,
    logged_end_date > end_date AS logged_overdue,
    logged_overdue <> overdue AS label_flips
FROM ${labelled_tasks} AS task
LEFT JOIN ${task_status_periods} AS period ON period.task_id = task.id AND valid_to IS NULL AND state = 'completed'
WHERE completed
