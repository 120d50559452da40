SELECT
    table_name,
    CAST(sum(copies) AS BIGINT) AS raw_rows,
    count(id) AS distinct_ids,
    CAST(sum(versions) AS BIGINT) AS distinct_rows,
    count(*) FILTER (versions > 1) AS conflicting_ids
FROM (
    SELECT table_name, id, count(id) AS copies, count(DISTINCT content) AS versions
    FROM ${current_state_rows}
    GROUP BY table_name, id
)
GROUP BY table_name
