SELECT id AS task_id, weight AS task_weight, delay AS delay_days, delay > 0 AS is_late
FROM ${labelled_tasks}
WHERE completed AND actual_end_date IS NOT NULL
