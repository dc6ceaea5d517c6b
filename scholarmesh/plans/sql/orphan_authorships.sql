-- Problems of the work-author relation, one row per problem found.
SELECT 'unknown_work' AS problem, a.work_id, a.author_id, 1::BIGINT AS n
FROM authorships a WHERE a.work_id NOT IN (SELECT work_id FROM works WHERE work_id IS NOT NULL)
UNION ALL
SELECT 'null_author', work_id, author_id, 1::BIGINT FROM authorships WHERE author_id IS NULL
UNION ALL
SELECT 'unknown_author', a.work_id, a.author_id, 1::BIGINT
FROM authorships a WHERE a.author_id IS NOT NULL AND a.author_id NOT IN (SELECT author_id FROM authors)
UNION ALL
SELECT 'repeated_row', work_id, author_id, count(*)::BIGINT
FROM authorships GROUP BY work_id, author_id, author_position, author_seq HAVING count(*) > 1
UNION ALL
SELECT 'null_seq', work_id, author_id, 1::BIGINT FROM authorships WHERE author_seq IS NULL
