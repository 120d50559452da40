SELECT
    level,
    node_id,
    count(*) AS total_tasks,
    count(*) FILTER (status = 'completed') AS completed_tasks,
    count(*) FILTER (calculated_overdue) AS overdue_tasks,
    CAST(sum(num_subtasks) AS BIGINT) AS subtasks,
    CAST(sum(num_completed_subtasks) AS BIGINT) AS completed_subtasks,
    CAST(sum(task_weight) AS DECIMAL(22, 2)) AS total_weight,
    floor(1000 * completed_tasks / total_tasks + 0.5) / 10 AS completion_rate,
    floor(1000 * overdue_tasks / total_tasks + 0.5) / 10 AS overdue_rate
FROM (
    SELECT
        unnest(['major_activity', 'kpi', 'milestone', 'ksi']) AS level,
        unnest([major_activity_id, kpi_id, milestone_id, ksi_id]) AS node_id,
        *
    FROM ${analytical_dataset}
)
WHERE node_id IS NOT NULL
GROUP BY level, node_id
