-- Within a run, a save's place among all the task's saves and among those in its state rise together.
WITH save AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY task_id ORDER BY history_date, history_id) AS place,
        row_number() OVER (PARTITION BY task_id, state ORDER BY history_date, history_id) AS place_in_state
    FROM (
        SELECT DISTINCT *, history_relation_id AS task_id, if(history_type = '-', 'deleted', status) AS state
        FROM tasks_task_history
        WHERE history_relation_id IS NOT NULL
    )
)
SELECT
    task_id,
    row_number() OVER in_order AS period_no,
    state,
    min(history_date) AS valid_from,
    lead(min(history_date)) OVER in_order AS valid_to,
    count(*) AS changes
FROM save
GROUP BY task_id, state, place - place_in_state
WINDOW in_order AS (PARTITION BY task_id ORDER BY min(place))
