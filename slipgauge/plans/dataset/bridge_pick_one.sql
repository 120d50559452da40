SELECT ksi_id, min(goal_id) AS goal_id, count(DISTINCT goal_id) AS linked_goals
FROM tasks_ksi_goals
WHERE ksi_id IS NOT NULL AND goal_id IS NOT NULL
GROUP BY ksi_id
