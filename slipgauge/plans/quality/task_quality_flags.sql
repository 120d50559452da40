WITH broken AS ${parent_child_violations},
flags AS (
    SELECT
        id AS task_id,
        position_id IS NULL AS no_position,
        EXISTS (
            FROM basedata_position AS post WHERE post.id = task.position_id AND post.department_id <> task.department_id
        ) AS department_conflict,
        (end_date < start_date OR actual_end_date < greatest(actual_start_date, start_date)) IS TRUE
            AS impossible_dates,
        on_fallback AS fallback_end_date,
        (is_overdue <> overdue) IS TRUE AS stored_flag_wrong,
        EXISTS (
            FROM broken WHERE broken.task_id = task.id AND rule = 'completed_task_incomplete_subtasks'
        ) AS has_incomplete_subtasks_at_completion,
        EXISTS (
            FROM broken WHERE broken.task_id = task.id AND rule = 'subtask_outside_parent_range'
        ) AS subtask_outside_range
    FROM ${labelled_tasks} AS task
)
SELECT *, CAST(list_sum(CAST([*COLUMNS(* EXCLUDE (task_id))] AS INTEGER[])) AS INTEGER) AS issue_count
FROM flags
