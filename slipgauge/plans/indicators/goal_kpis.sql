WITH credit AS (
    SELECT DISTINCT link.goal_id, task.id, task.completed, task.overdue
    FROM ${labelled_tasks} AS task
    JOIN ${hierarchy_join} AS ancestors ON ancestors.task_id = task.id
    JOIN tasks_ksi_goals AS link ON link.ksi_id = ancestors.ksi_id
    WHERE link.goal_id IN (SELECT id FROM tasks_goal)
)
SELECT
    goal.id AS goal_id,
    goal.goal_name,
    count(credit.id) AS total_tasks,
    count(*) FILTER (credit.id IN (SELECT id FROM credit GROUP BY id HAVING count(*) > 1)) AS shared_tasks,
    count(*) FILTER (completed) AS completed_tasks,
    count(*) FILTER (overdue) AS overdue_tasks,
    floor(1000 * completed_tasks / nullif(total_tasks, 0) + 0.5) / 10 AS completion_rate,
    floor(1000 * overdue_tasks / nullif(total_tasks, 0) + 0.5) / 10 AS overdue_rate
FROM (SELECT DISTINCT * FROM tasks_goal) AS goal
LEFT JOIN credit ON credit.goal_id = goal.id
GROUP BY goal.id, goal.goal_name
