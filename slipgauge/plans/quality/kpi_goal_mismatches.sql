SELECT
    kpi.id AS kpi_id,
    kpi.goal_id AS direct_goal_id,
    initiative.id AS ksi_id,
    count(DISTINCT link.goal_id) AS chain_goals
FROM tasks_kpi AS kpi
LEFT JOIN tasks_milestone AS milestone ON milestone.id = kpi.milestone_id
LEFT JOIN tasks_ksi AS initiative ON initiative.id = milestone.ksi_id
LEFT JOIN tasks_ksi_goals AS link ON link.ksi_id = initiative.id
WHERE kpi.goal_id IS NOT NULL
GROUP BY kpi.id, kpi.goal_id, initiative.id
HAVING bool_or(link.goal_id = kpi.goal_id) IS NOT TRUE
