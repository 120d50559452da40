WITH post AS (SELECT DISTINCT * FROM basedata_position)
SELECT
    count(*) AS total_tasks,
    count(*) FILTER (task.department_id <> post.department_id) AS conflicting_dept,
    count(*) - count(task.department_id) AS task_dept_null,
    count(*) - count(post.department_id) AS position_dept_null,
    count(task.department_id) FILTER (task.department_id NOT IN (SELECT id FROM basedata_department))
        AS task_invalid_dept,
    (SELECT count(department_id) FROM post ANTI JOIN basedata_department AS known ON known.id = post.department_id)
        AS position_invalid_dept
FROM ${labelled_tasks} AS task
LEFT JOIN post ON post.id = task.position_id
