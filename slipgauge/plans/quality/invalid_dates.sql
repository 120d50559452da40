SELECT *
FROM (
    SELECT
        unnest([
            if(end_date < start_date, 'end_before_start', NULL),
            if(actual_end_date < actual_start_date, 'actual_end_before_actual_start', NULL),
            if(actual_end_date < start_date, 'actual_end_before_planned_start', NULL),
            if(actual_start_date < start_date, 'actual_start_before_planned', NULL),
            if(on_fallback, 'completed_no_end_date', NULL),
            if(NOT completed AND actual_end_date IS NOT NULL, 'incomplete_with_end_date', NULL)
        ]) AS rule,
        id AS task_id, status, start_date, end_date, actual_start_date, actual_end_date
    FROM ${labelled_tasks}
)
WHERE rule IS NOT NULL
