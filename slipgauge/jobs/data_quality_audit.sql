WITH rule AS (
    SELECT 'missing_assignments' AS section, unnest([
        'tasks_without_position', 'positions_without_users', 'tasks_assigned_to_inactive_users',
        'users_without_valid_position'
    ]) AS name
    UNION ALL
    SELECT 'invalid_dates', unnest([
        'end_before_start', 'actual_end_before_actual_start', 'actual_end_before_planned_start',
        'actual_start_before_planned', 'completed_no_end_date', 'incomplete_with_end_date'
    ])
    UNION ALL
    SELECT 'parent_child_violations', unnest([
        'completed_task_incomplete_subtasks', 'task_invalid_major_activity', 'orphaned_subtasks',
        'subtask_outside_parent_range'
    ])
),
broken(name) AS (
    SELECT rule FROM ${missing_assignments}
    UNION ALL SELECT rule FROM ${invalid_dates}
    UNION ALL SELECT rule FROM ${parent_child_violations}
)
SELECT section, name AS measure, (SELECT count(*) FROM broken WHERE broken.name = rule.name) AS value
FROM rule
UNION ALL
SELECT name, table_name, value FROM (UNPIVOT ${key_profile} ON raw_rows, distinct_ids, distinct_rows)
UNION ALL
SELECT 'department_consistency', name, value FROM (UNPIVOT ${department_consistency} ON COLUMNS(*))
UNION ALL
SELECT 'overdue_' || date_source, name, value FROM (UNPIVOT ${overdue_consistency} ON COLUMNS(* EXCLUDE (date_source)))
UNION ALL
SELECT 'duplicates', 'row_count_no_dedup', count(*)
FROM tasks_task
LEFT JOIN basedata_position ON basedata_position.id = tasks_task.position_id
