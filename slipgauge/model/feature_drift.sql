WITH cell AS (
    UNPIVOT (SELECT split, CAST(COLUMNS(* EXCLUDE (task_id, split, label, row_weight)) AS DOUBLE) FROM ${model_matrix})
    ON COLUMNS(* EXCLUDE (split))
)
SELECT
    name AS feature,
    avg(value) FILTER (split = 'train') AS train_mean,
    avg(value) FILTER (split = 'test') AS test_mean,
    max(abs(train_share - test_share)) AS ks_distance
FROM (
    SELECT
        *,
        count(*) FILTER (split = 'train') OVER so_far / nullif(count(*) FILTER (split = 'train') OVER whole, 0)
            AS train_share,
        count(*) FILTER (split = 'test') OVER so_far / nullif(count(*) FILTER (split = 'test') OVER whole, 0)
            AS test_share
    FROM cell
    WINDOW whole AS (PARTITION BY name), so_far AS (PARTITION BY name ORDER BY value)
)
GROUP BY name
