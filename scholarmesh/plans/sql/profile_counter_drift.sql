-- Stored profile counters against counts derived from authorships and works.
WITH p AS (
  SELECT TRY_CAST(regexp_extract(id, 'A([0-9]+)[^A]*$', 1) AS BIGINT) AS author_id,
         works_count AS stored_works, cited_by_count AS stored_citations
  FROM author_profiles
), aw AS (
  SELECT DISTINCT author_id, work_id FROM authorships
  WHERE author_id IS NOT NULL AND work_id IS NOT NULL
), actual AS (
  SELECT aw.author_id, count(*) AS actual_works, sum(coalesce(w.cited_by_count, 0)) AS actual_citations
  FROM aw LEFT JOIN works w ON aw.work_id = w.work_id GROUP BY aw.author_id
)
SELECT p.author_id, p.stored_works,
       coalesce(a.actual_works, 0)::BIGINT AS actual_works,
       (p.stored_works - coalesce(a.actual_works, 0))::BIGINT AS works_gap,
       p.stored_citations,
       coalesce(a.actual_citations, 0)::BIGINT AS actual_citations
FROM p LEFT JOIN actual a ON p.author_id = a.author_id
