SELECT id AS task_id, start_date AS planned_start_date, split, cutoff_date
FROM ${checkpoint_tasks}
