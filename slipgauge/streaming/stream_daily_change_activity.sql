SELECT
    change_date,
    count(*) AS changes,
    count(*) FILTER (history_type = '+') AS created,
    count(*) FILTER (history_type = '~') AS changed,
    count(*) FILTER (history_type = '-') AS deleted,
    count(DISTINCT history_relation_id) AS tasks_touched,
    max(saves_of_task) AS busiest_task_changes
FROM (
    SELECT *, count(history_relation_id) OVER (PARTITION BY change_date, history_relation_id) AS saves_of_task
    FROM (
        SELECT DISTINCT *, CAST(make_timestamp(epoch_us(history_date)) AS DATE) AS change_date FROM tasks_task_history
    )
)
GROUP BY change_date
