SELECT department_name, count(*) AS late_tasks, floor(10 * sum(delay) / count(*) + 0.5) / 10 AS avg_delay_days
FROM ${placed_tasks}
WHERE delay > 0
GROUP BY department_name
