-- The eligible tasks with their checkpoint, start state and side of the split.
WITH eligible AS (SELECT * FROM ${labelled_tasks} WHERE end_date > start_date + 7)
SELECT
    *,
    start_date + 7 AS prediction_date,
    CASE
        WHEN actual_start_date <= start_date THEN 'on_time'
        WHEN actual_start_date <= start_date + 7 THEN 'late'
        ELSE 'unknown'
    END AS start_state,
    if(start_date < cutoff_date, 'train', 'test') AS split
FROM (SELECT *, (SELECT list_sort(list(start_date))[4 * count(*) // 5 + 1] FROM eligible) AS cutoff_date FROM eligible)
