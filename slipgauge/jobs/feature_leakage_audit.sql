WITH task AS (
    FROM ${feature_table} AS feature
    JOIN ${task_state_at_checkpoint} AS state USING (task_id, prediction_date)
    JOIN ${workload_without_hindsight} AS workload USING (task_id, prediction_date)
    WHERE calculated_overdue IS NOT NULL
),
checks AS (
    SELECT unnest(['not_on_record', 'already_completed', 'not_eligible_then', 'deadline', 'start_state', 'workload'])
        AS check_name
),
verdict AS (
    SELECT
        check_name,
        CAST(calculated_overdue AS INTEGER) AS overdue,
        CASE check_name
            WHEN 'not_on_record' THEN record_state <> 'present'
            WHEN 'already_completed' THEN saved_status IS NOT DISTINCT FROM 'completed'
            WHEN 'not_eligible_then' THEN saved_end_date IS NULL OR saved_end_date <= prediction_date
            WHEN 'deadline' THEN saved_end_date IS DISTINCT FROM planned_end_date
            WHEN 'workload' THEN scheduled_tasks IS DISTINCT FROM employee_active_workload
            ELSE started_late_cat <> CASE
                WHEN saved_actual_start_date <= planned_start_date THEN 'on_time'
                WHEN saved_actual_start_date <= prediction_date THEN 'late'
                ELSE 'unknown'
            END
        END AS affected
    FROM checks JOIN task ON check_name = 'not_on_record' OR record_state = 'present'
)
SELECT
    check_name,
    count(affected) AS checked_tasks,
    count(*) FILTER (affected) AS affected_tasks,
    avg(overdue) FILTER (affected) AS overdue_share_affected,
    avg(overdue) FILTER (NOT affected) AS overdue_share_unaffected
FROM checks LEFT JOIN verdict USING (check_name)
GROUP BY check_name
