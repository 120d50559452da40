SELECT
    *,
    floor(1000 * overdue / total + 0.5) / 10 AS overdue_rate,
    floor(1000 * completed / total + 0.5) / 10 AS completion_rate
FROM (
    SELECT
        if(is_planned, 'Planned', 'Unplanned') AS label,
        count(*) AS total,
        count(*) FILTER (overdue) AS overdue,
        count(*) FILTER (completed) AS completed
    FROM ${labelled_tasks}
    WHERE is_planned IS NOT NULL
    GROUP BY is_planned
)
