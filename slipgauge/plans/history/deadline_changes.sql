WITH step AS (
    SELECT
        history_relation_id AS task_id,
        end_date - lag(end_date) OVER (PARTITION BY history_relation_id ORDER BY history_date, history_id) AS days
    FROM tasks_task_history
    WHERE end_date IS NOT NULL
)
SELECT
    is_planned,
    ['0', '1', '2', '3+'][least(moves, 3) + 1] AS moves_band,
    count(*) AS tasks,
    count(*) FILTER (overdue) AS overdue_tasks,
    floor(1000 * overdue_tasks / tasks + 0.5) / 10 AS overdue_rate,
    CAST(sum(moves) AS BIGINT) AS total_moves,
    CAST(sum(shift) AS BIGINT) AS total_shift_days
FROM (
    SELECT task.id, is_planned, overdue, count(*) FILTER (days <> 0) AS moves, coalesce(sum(days), 0) AS shift
    FROM ${labelled_tasks} AS task
    LEFT JOIN step ON step.task_id = task.id
    GROUP BY ALL
)
GROUP BY is_planned, moves_band
