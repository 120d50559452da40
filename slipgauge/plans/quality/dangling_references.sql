WITH link(child_table, child_column, parent_table) AS (
    VALUES
        ('tasks_task', 'major_activity_id', 'tasks_major_activity'),
        ('tasks_task', 'position_id', 'basedata_position'),
        ('tasks_task', 'department_id', 'basedata_department'),
        ('tasks_sub_task', 'task_id', 'tasks_task'),
        ('tasks_task_history', 'history_relation_id', 'tasks_task'),
        ('tasks_major_activity', 'kpi_id', 'tasks_kpi'),
        ('tasks_kpi', 'milestone_id', 'tasks_milestone'),
        ('tasks_milestone', 'ksi_id', 'tasks_ksi'),
        ('tasks_ksi_goals', 'ksi_id', 'tasks_ksi'),
        ('tasks_ksi_goals', 'goal_id', 'tasks_goal'),
        ('basedata_position', 'department_id', 'basedata_department'),
        ('basedata_position', 'user_id', 'users_user'),
        ('users_user', 'current_position_id', 'basedata_position')
),
record AS (
    SELECT * FROM ${current_state_rows} WHERE id IS NOT NULL
    UNION SELECT 'tasks_task_history', NULL, to_json(tasks_task_history) FROM tasks_task_history
    UNION SELECT 'tasks_ksi_goals', NULL, to_json(tasks_ksi_goals) FROM tasks_ksi_goals
),
used AS (
    SELECT link.*, content, json_extract_string(content, child_column) AS target
    FROM link
    LEFT JOIN record ON record.table_name = link.child_table
)
SELECT
    child_table,
    child_column,
    count(used.content) AS records,
    count(used.content) - count(target) AS null_keys,
    count(target) FILTER (parent.id IS NULL) AS dangling_records,
    count(DISTINCT target) FILTER (parent.id IS NULL) AS dangling_keys
FROM used
LEFT JOIN (SELECT DISTINCT table_name, id FROM record) AS parent
    ON parent.table_name = used.parent_table AND parent.id = used.target
GROUP BY child_table, child_column
