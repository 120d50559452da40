SELECT
    department_name,
    count(*) AS tasks,
    avg(delay) AS mean_delay,
    stddev_samp(delay) AS stddev_delay,
    quantile_cont(delay, 0.5) AS median_delay,
    quantile_cont(delay, 0.9) AS p90_delay
FROM ${placed_tasks}
WHERE delay IS NOT NULL AND department_name IS NOT NULL
GROUP BY department_name
