SELECT
    count(*) AS pairs,
    if(count(DISTINCT weight) > 1 AND count(DISTINCT delay) > 1, round(corr(weight, delay), 3), NULL) AS correlation
FROM ${labelled_tasks}
WHERE weight IS NOT NULL AND delay IS NOT NULL
