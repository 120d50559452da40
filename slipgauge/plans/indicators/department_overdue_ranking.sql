SELECT
    department_name,
    CAST(row_number() OVER (ORDER BY overdue_rate, department_name) AS INTEGER) AS ranking,
    total_tasks,
    overdue_rate
FROM ${department_kpis}
WHERE total_tasks >= 20
