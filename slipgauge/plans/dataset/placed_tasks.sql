-- The labelled tasks with the names that they are reported under.
SELECT task.*, place.department_name, place.position_name, place.employee_id
FROM ${labelled_tasks} AS task
JOIN ${org_join} AS place ON place.task_id = task.id
