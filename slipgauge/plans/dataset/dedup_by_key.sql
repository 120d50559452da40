SELECT *, count(*) AS copies
FROM tasks_sub_task
GROUP BY ALL
