SELECT
    position_name,
    CAST(row_number() OVER (ORDER BY assigned_tasks DESC, position_name) AS INTEGER) AS ranking,
    assigned_tasks, completed_tasks, overdue_tasks, total_assigned_weight, completion_rate, overdue_rate
FROM ${position_kpis}
QUALIFY ranking <= 15
