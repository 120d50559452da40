SELECT
    task_id, planned_start_date, planned_end_date, eligible.prediction_date, actual_start_date, actual_end_date, status,
    is_overdue AS stored_overdue,
    weight AS task_weight,
    is_planned,
    derived_from_cross_department_assignment_id IS NOT NULL AS is_cross_department,
    position_id, department_id, planned_duration_days, created_date, days_remaining_at_pred, num_revisions_before_pred,
    started_late, started_late_cat, employee_active_workload,
    overdue AS calculated_overdue
FROM ${eligible_population} AS eligible
JOIN ${revisions_before_prediction} USING (task_id)
JOIN ${employee_workload} USING (task_id)
JOIN ${labelled_tasks} AS task ON task.id = task_id
