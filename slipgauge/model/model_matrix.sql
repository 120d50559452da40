WITH kept AS (
    SELECT feature.*, split, bool_or(split = 'train') OVER (PARTITION BY started_late_cat) AS state_seen
    FROM ${feature_table} AS feature
    JOIN ${time_split} USING (task_id)
    WHERE calculated_overdue IS NOT NULL
)
SELECT
    task_id,
    split,
    planned_duration_days,
    days_remaining_at_pred,
    coalesce(CAST(task_weight AS DOUBLE), median(CAST(task_weight AS DOUBLE)) OVER side, 0) AS task_weight,
    if(is_planned, 1, 0) AS is_planned,
    if(is_cross_department, 1, 0) AS is_cross_department,
    num_revisions_before_pred,
    dept_historical_overdue_rate,
    coalesce(employee_active_workload, 0) AS employee_active_workload,
    if(state_seen AND started_late_cat = 'late', 1, 0) AS startcat_late,
    if(state_seen AND started_late_cat = 'on_time', 1, 0) AS startcat_on_time,
    if(state_seen AND started_late_cat = 'unknown', 1, 0) AS startcat_unknown,
    if(calculated_overdue, 1, 0) AS label,
    CASE
        WHEN split = 'test' THEN NULL
        WHEN NOT calculated_overdue THEN 1
        ELSE count(*) FILTER (NOT calculated_overdue) OVER side / count(*) FILTER (calculated_overdue) OVER side
    END AS row_weight
FROM kept
JOIN ${department_target_encoding} USING (task_id, split)
WINDOW side AS (PARTITION BY split)
