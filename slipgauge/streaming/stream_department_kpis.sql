SELECT department_name, total_tasks, completed_tasks, overdue_tasks, completion_rate, overdue_rate
FROM ${department_kpis}
