SELECT
    post.id AS position_id,
    post.user_id,
    'position' AS claimed_by,
    if(person.id IS NULL, 'missing', if(person.current_position_id IS NULL, 'unset', 'elsewhere')) AS other_side
FROM basedata_position AS post
LEFT JOIN users_user AS person ON person.id = post.user_id
WHERE post.user_id IS NOT NULL AND person.current_position_id IS DISTINCT FROM post.id
UNION
SELECT
    person.current_position_id,
    person.id,
    'user',
    if(post.id IS NULL, 'missing', if(post.user_id IS NULL, 'unset', 'elsewhere'))
FROM users_user AS person
LEFT JOIN basedata_position AS post ON post.id = person.current_position_id
WHERE person.current_position_id IS NOT NULL AND post.user_id IS DISTINCT FROM person.id
