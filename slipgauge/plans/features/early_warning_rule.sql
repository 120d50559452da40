SELECT
    rule,
    count(*) FILTER (flagged AND overdue) AS true_positives,
    count(*) FILTER (flagged AND NOT overdue) AS false_positives,
    count(*) FILTER (NOT flagged AND overdue) AS false_negatives,
    count(*) FILTER (NOT flagged AND NOT overdue) AS true_negatives,
    true_positives + false_positives AS review_workload,
    true_positives / greatest(review_workload, 1) AS "precision",
    true_positives / greatest(true_positives + false_negatives, 1) AS recall,
    if(true_positives = 0, 0, 2 * "precision" * recall / ("precision" + recall)) AS f1,
    (true_positives + true_negatives) / greatest(count(overdue), 1) AS accuracy
FROM (
    SELECT rule, overdue, rule = 'flag_all' OR start_state = 'unknown' AS flagged
    FROM (VALUES ('not_started'), ('flag_all')) AS rules(rule)
    LEFT JOIN ${checkpoint_tasks} ON split = 'test'
)
GROUP BY rule
