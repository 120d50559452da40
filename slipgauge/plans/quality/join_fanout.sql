-- The joins are really made. Raw rows are numbered, so that the size of each prefix of a chain can be counted.
WITH task AS (SELECT row_number() OVER () AS n, * FROM tasks_task),
hierarchy AS (
    SELECT
        [
            count(DISTINCT (task.n, activity.n)),
            count(DISTINCT (task.n, activity.n, kpi.n)),
            count(DISTINCT (task.n, activity.n, kpi.n, milestone.n)),
            count(DISTINCT (task.n, activity.n, kpi.n, milestone.n, initiative.n)),
            count(DISTINCT (task.n, activity.n, kpi.n, milestone.n, initiative.n, pair.n)),
            count(*)
        ] AS sizes,
        count(DISTINCT task.id) AS tasks,
        count(DISTINCT (task.id, pair.goal_id)) AS pairs
    FROM task
    LEFT JOIN (SELECT row_number() OVER () AS n, * FROM tasks_major_activity) AS activity
        ON activity.id = task.major_activity_id
    LEFT JOIN (SELECT row_number() OVER () AS n, * FROM tasks_kpi) AS kpi ON kpi.id = activity.kpi_id
    LEFT JOIN (SELECT row_number() OVER () AS n, * FROM tasks_milestone) AS milestone ON milestone.id = kpi.milestone_id
    LEFT JOIN (SELECT row_number() OVER () AS n, * FROM tasks_ksi) AS initiative ON initiative.id = milestone.ksi_id
    LEFT JOIN (SELECT row_number() OVER () AS n, * FROM tasks_ksi_goals) AS pair ON pair.ksi_id = initiative.id
    LEFT JOIN tasks_goal ON tasks_goal.id = pair.goal_id
),
organisation AS (
    SELECT
        [count(DISTINCT (task.n, post.n)), count(DISTINCT (task.n, post.n, department.n)), count(*)] AS sizes,
        count(DISTINCT task.id) AS tasks
    FROM task
    LEFT JOIN (SELECT row_number() OVER () AS n, * FROM basedata_position) AS post ON post.id = task.position_id
    LEFT JOIN (SELECT row_number() OVER () AS n, * FROM basedata_department) AS department
        ON department.id = post.department_id
    LEFT JOIN users_user ON users_user.id = post.user_id
)
SELECT
    unnest(['major_activity', 'kpi', 'milestone', 'ksi', 'ksi_goals', 'goal']) AS link,
    unnest(sizes) AS raw_rows,
    unnest([tasks, tasks, tasks, tasks, pairs, pairs]) AS deduped_rows
FROM hierarchy
UNION ALL
SELECT unnest(['position', 'department', 'user']), unnest(sizes), tasks
FROM organisation
