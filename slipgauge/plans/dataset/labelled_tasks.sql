-- The distinct source tasks with their outcome.
SELECT
    *,
    status = 'completed' AS completed,
    CASE completed
        WHEN true THEN coalesce(actual_end_date, CAST(make_timestamp(epoch_us(updated_date)) AS DATE))
        WHEN false THEN DATE '2026-07-01'
    END AS judged_on,
    judged_on > end_date AS overdue,
    completed IS TRUE AND actual_end_date IS NULL AS on_fallback,
    CASE WHEN completed THEN CAST(actual_end_date - end_date AS INTEGER) END AS delay
FROM (SELECT DISTINCT * FROM tasks_task)
