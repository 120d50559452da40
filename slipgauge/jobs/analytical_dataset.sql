SELECT
    task.id AS task_id,
    task.task_name,
    ancestors.* EXCLUDE (task_id),
    place.* EXCLUDE (task_id),
    task.start_date AS planned_start_date,
    task.end_date AS planned_end_date,
    task.actual_start_date,
    task.actual_end_date,
    task.status,
    task.is_overdue AS stored_overdue,
    task.overdue AS calculated_overdue,
    task.weight AS task_weight,
    task.is_planned,
    children.* EXCLUDE (task_id),
    saves.num_revisions,
    task.derived_from_cross_department_assignment_id IS NOT NULL AS is_cross_department,
    task.created_date,
    task.updated_date
FROM ${labelled_tasks} AS task
JOIN ${hierarchy_join} AS ancestors ON ancestors.task_id = task.id
JOIN ${org_join} AS place ON place.task_id = task.id
JOIN ${subtask_rollup} AS children ON children.task_id = task.id
JOIN ${revision_rollup} AS saves ON saves.task_id = task.id
