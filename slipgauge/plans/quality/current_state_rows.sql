-- Every raw row of the current-state tables as JSON, after one row without an id that stands for the table itself.
SELECT unnest([
    'tasks_task', 'tasks_sub_task', 'tasks_major_activity', 'tasks_kpi', 'tasks_milestone', 'tasks_ksi', 'tasks_goal',
    'basedata_department', 'basedata_position', 'users_user'
]) AS table_name, NULL AS id, NULL AS content
UNION ALL SELECT 'tasks_task', id, to_json(tasks_task) FROM tasks_task
UNION ALL SELECT 'tasks_sub_task', id, to_json(tasks_sub_task) FROM tasks_sub_task
UNION ALL SELECT 'tasks_major_activity', id, to_json(tasks_major_activity) FROM tasks_major_activity
UNION ALL SELECT 'tasks_kpi', id, to_json(tasks_kpi) FROM tasks_kpi
UNION ALL SELECT 'tasks_milestone', id, to_json(tasks_milestone) FROM tasks_milestone
UNION ALL SELECT 'tasks_ksi', id, to_json(tasks_ksi) FROM tasks_ksi
UNION ALL SELECT 'tasks_goal', id, to_json(tasks_goal) FROM tasks_goal
UNION ALL SELECT 'basedata_department', id, to_json(basedata_department) FROM basedata_department
UNION ALL SELECT 'basedata_position', id, to_json(basedata_position) FROM basedata_position
UNION ALL SELECT 'users_user', id, to_json(users_user) FROM users_user
