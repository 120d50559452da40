SELECT
    count(*) AS missing_department,
    count(*) - count(post.id) AS also_missing_position,
    count(post.id) - count(post.department_id) AS position_without_department,
    count(post.department_id) AS position_department_dangling
FROM ${org_join} AS place
LEFT JOIN (SELECT DISTINCT * FROM basedata_position) AS post ON post.id = place.position_id
WHERE place.department_id IS NULL
