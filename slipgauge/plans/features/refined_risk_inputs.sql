WITH task AS (
    SELECT task.* EXCLUDE (department_id), post.department_id, saved_status, saved_actual_start_date
    FROM ${checkpoint_tasks} AS task
    JOIN ${task_state_at_checkpoint} AS state ON state.task_id = task.id
    LEFT JOIN (SELECT DISTINCT id, department_id FROM basedata_position) AS post ON post.id = task.position_id
),
training AS (SELECT *, CAST(overdue AS INTEGER) AS label FROM task WHERE split = 'train')
SELECT
    id AS task_id,
    split,
    CASE
        WHEN saved_actual_start_date <= start_date THEN 'on_time'
        WHEN saved_actual_start_date <= prediction_date THEN 'late'
        WHEN saved_actual_start_date IS NOT NULL OR saved_status = 'not_started' THEN 'not_started'
        ELSE 'unrecorded'
    END AS start_state,
    department_id,
    coalesce(
        (SELECT avg(label) FROM training WHERE department_id = task.department_id), (SELECT avg(label) FROM training)
    ) AS position_dept_overdue_rate,
    coalesce(
        (SELECT var_samp(delay) FROM training WHERE department_id = task.department_id),
        (SELECT var_samp(delay) FROM training),
        0
    ) AS dept_delay_variance,
    coalesce(
        (
            SELECT avg(label)
            FROM training
            WHERE major_activity_id = task.major_activity_id
                AND major_activity_id IN (SELECT id FROM tasks_major_activity)
                AND start_date < task.start_date
        ),
        (SELECT avg(label) FROM training)
    ) AS activity_overdue_rate
FROM task
