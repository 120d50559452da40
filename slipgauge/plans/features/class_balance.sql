SELECT
    scope,
    overdue AS calculated_overdue,
    count(*) AS tasks,
    count(*) / sum(count(*)) OVER (PARTITION BY scope) AS share
FROM (SELECT unnest(['all', split]) AS scope, overdue FROM ${checkpoint_tasks})
WHERE overdue IS NOT NULL
GROUP BY scope, overdue
