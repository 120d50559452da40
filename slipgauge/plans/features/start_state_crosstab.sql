SELECT
    start_state AS started_late_cat,
    count(*) AS eligible_tasks,
    count(*) FILTER (split = 'train') AS train_tasks,
    avg(CAST(overdue AS INTEGER)) FILTER (split = 'train') AS overdue_share,
    1 - overdue_share AS on_time_share
FROM ${checkpoint_tasks}
GROUP BY start_state
