SELECT id AS task_id, if(reason IS NULL, 'accepted', 'quarantine') AS destination, reason, overdue AS calculated_overdue
FROM (
    SELECT
        *,
        CASE
            WHEN end_date < start_date THEN 'end_before_start'
            WHEN actual_end_date < actual_start_date THEN 'actual_end_before_actual_start'
            WHEN actual_end_date < start_date THEN 'actual_end_before_planned_start'
        END AS reason
    FROM ${labelled_tasks}
)
