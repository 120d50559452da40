SELECT *, rows_read - rows_written AS rows_dropped
FROM (
    SELECT table_name, raw_rows AS rows_read, distinct_ids AS rows_written FROM ${key_profile}
    UNION ALL
    SELECT 'tasks_ksi_goals', count(*), count(DISTINCT (ksi_id, goal_id)) FROM tasks_ksi_goals
    UNION ALL
    SELECT 'tasks_task_history', count(*), count(*) FROM tasks_task_history
)
