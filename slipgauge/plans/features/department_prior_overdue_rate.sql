WITH task AS ${checkpoint_tasks}
SELECT
    task.id AS task_id,
    task.department_id,
    count(earlier.overdue) AS prior_tasks,
    avg(CAST(earlier.overdue AS INTEGER)) AS prior_overdue_rate
FROM task
LEFT JOIN (SELECT * FROM task WHERE split = 'train') AS earlier
    ON earlier.department_id = task.department_id AND earlier.start_date < task.start_date
GROUP BY task.id, task.department_id
