WITH dataset AS ${analytical_dataset}
SELECT *, violations <= allowed AS passed
FROM (
    SELECT 'one_row_per_task' AS check_name, count(*) - count(DISTINCT task_id) AS violations, 0::BIGINT AS allowed
    FROM dataset
    UNION ALL
    SELECT 'label_complete', count(*) - count(calculated_overdue), 0
    FROM dataset
    WHERE status IS DISTINCT FROM 'completed' OR actual_end_date IS NOT NULL OR updated_date IS NOT NULL
    UNION ALL
    SELECT 'department_conflicts', conflicting_dept, 31 FROM ${department_consistency}
    UNION ALL
    SELECT 'no_orphaned_subtasks', count(*), 0 FROM ${parent_child_violations} WHERE rule = 'orphaned_subtasks'
    UNION ALL
    SELECT 'no_leaking_features', count(*), 0
    FROM (DESCRIBE SELECT * FROM ${model_matrix})
    WHERE column_name IN ('actual_end_date', 'is_overdue', 'stored_overdue', 'subtask_completion_pct')
    UNION ALL
    SELECT 'runway', count(*), 0 FROM ${eligible_population} WHERE planned_end_date <= prediction_date
)
