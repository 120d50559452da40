SELECT DISTINCT
    task.id AS task_id,
    department.id AS department_id,
    department.department_name,
    post.id AS position_id,
    post.position_name,
    holder.id AS employee_id
FROM tasks_task AS task
LEFT JOIN basedata_position AS post ON post.id = task.position_id
LEFT JOIN basedata_department AS department ON department.id = post.department_id
LEFT JOIN users_user AS holder ON holder.id = post.user_id
