SELECT DISTINCT
    task.id AS task_id,
    activity.id AS major_activity_id,
    kpi.id AS kpi_id,
    milestone.id AS milestone_id,
    initiative.id AS ksi_id,
    (
        SELECT min(link.goal_id)
        FROM tasks_ksi_goals AS link
        WHERE link.ksi_id = initiative.id AND link.goal_id IN (SELECT id FROM tasks_goal)
    ) AS goal_id
FROM tasks_task AS task
LEFT JOIN tasks_major_activity AS activity ON activity.id = task.major_activity_id
LEFT JOIN tasks_kpi AS kpi ON kpi.id = activity.kpi_id
LEFT JOIN tasks_milestone AS milestone ON milestone.id = kpi.milestone_id
LEFT JOIN tasks_ksi AS initiative ON initiative.id = milestone.ksi_id
