WITH save AS (SELECT DISTINCT * FROM tasks_task_history),
-- The saves after which the task was never saved with another position.
settled AS (
    FROM save
    WHERE NOT EXISTS (
        FROM save AS later
        WHERE later.history_relation_id = save.history_relation_id
            AND later.position_id IS DISTINCT FROM save.position_id
            AND (later.history_date, later.history_id) > (save.history_date, save.history_id)
    )
),
task AS (
    SELECT
        id,
        position_id,
        CASE
            WHEN position_id IS NULL THEN NULL
            WHEN NOT EXISTS (FROM save WHERE history_relation_id = own.id) THEN created_date
            ELSE (
                SELECT min(history_date)
                FROM settled
                WHERE history_relation_id = own.id AND position_id = own.position_id
            )
        END AS assigned_at
    FROM (SELECT DISTINCT * FROM tasks_task) AS own
)
SELECT
    task.id AS task_id,
    task.position_id,
    task.assigned_at,
    if(held.history_type = '-', NULL, held.user_id) AS assigned_employee_id,
    post.user_id AS current_employee_id,
    CASE
        WHEN task.position_id IS NULL THEN 'unassigned'
        WHEN held.history_id IS NULL OR held.history_type = '-' THEN 'unknown'
        WHEN held.user_id IS NULL THEN 'vacant'
        WHEN held.user_id = post.user_id THEN 'same_holder'
        ELSE 'other_holder'
    END AS attribution
FROM task
LEFT JOIN (SELECT DISTINCT id, user_id FROM basedata_position) AS post ON post.id = task.position_id
LEFT JOIN basedata_position_history AS held
    ON held.history_relation_id = task.position_id AND held.history_date <= task.assigned_at
QUALIFY row_number() OVER (PARTITION BY task.id ORDER BY held.history_date DESC, held.history_id DESC) = 1
