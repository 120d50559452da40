SELECT bucket, count(id) AS tasks, floor(1000 * tasks / nullif(sum(count(id)) OVER (), 0) + 0.5) / 10 AS share_pct
FROM (
    VALUES
        ('Completed - On Time', true, false),
        ('Completed - Late', true, true),
        ('Active - On Track', false, false),
        ('Active - Overdue', false, true)
) AS outcome(bucket, completed, overdue)
LEFT JOIN ${labelled_tasks} USING (completed, overdue)
GROUP BY bucket
