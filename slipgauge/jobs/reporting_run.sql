SELECT 'data_quality_audit' AS output_name, 1 AS stage, count(*) AS row_count FROM ${data_quality_audit}
UNION ALL SELECT 'analytical_dataset', 2, count(*) FROM ${analytical_dataset}
UNION ALL SELECT 'org_kpis', 3, count(*) FROM ${org_kpis}
UNION ALL SELECT 'department_kpis', 3, count(*) FROM ${department_kpis}
UNION ALL SELECT 'department_avg_delay', 3, count(*) FROM ${department_avg_delay}
UNION ALL SELECT 'position_kpis', 3, count(*) FROM ${position_kpis}
