SELECT 'tasks_without_position' AS rule, id AS record_id FROM tasks_task WHERE position_id IS NULL
UNION
SELECT 'positions_without_users', id FROM basedata_position WHERE user_id IS NULL
UNION
SELECT 'tasks_assigned_to_inactive_users', id
FROM tasks_task
WHERE position_id IN (SELECT id FROM basedata_position WHERE user_id IN (SELECT id FROM users_user WHERE NOT is_active))
UNION
SELECT 'users_without_valid_position', person.id
FROM users_user AS person
ANTI JOIN basedata_position AS post ON post.id = person.current_position_id
