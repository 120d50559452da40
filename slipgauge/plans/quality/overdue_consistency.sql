SELECT
    scope.name AS date_source,
    count(task_id) AS total_tasks,
    count(*) FILTER (stored_overdue > calculated_overdue) AS stored_true_calc_false,
    count(*) FILTER (stored_overdue < calculated_overdue) AS stored_false_calc_true,
    count(*) FILTER (stored_overdue = calculated_overdue) AS agree,
    count(*) FILTER (calculated_overdue) AS calc_overdue_total,
    count(*) FILTER (stored_overdue) AS stored_overdue_total
FROM (VALUES ('all'), ('real_date'), ('fallback_used')) AS scope(name)
LEFT JOIN ${overdue_label} AS task ON scope.name IN ('all', task.date_source)
GROUP BY scope.name
