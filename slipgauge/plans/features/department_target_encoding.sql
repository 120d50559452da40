SELECT
    id AS task_id,
    split,
    department_id,
    coalesce(own_rate, overall_rate) AS dept_historical_overdue_rate,
    own_rate IS NULL AS used_global_rate
FROM (
    SELECT
        *,
        avg(CAST(overdue AS INTEGER)) FILTER (split = 'train' AND department_id IS NOT NULL)
            OVER (PARTITION BY department_id) AS own_rate,
        avg(CAST(overdue AS INTEGER)) FILTER (split = 'train') OVER () AS overall_rate
    FROM ${checkpoint_tasks}
)
