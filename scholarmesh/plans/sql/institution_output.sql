-- Affiliated profiles, distinct works and citations per catalog institution.
WITH aff AS (
  SELECT DISTINCT TRY_CAST(regexp_extract(p.id, 'A([0-9]+)[^A]*$', 1) AS BIGINT) AS author_id,
         u.a.institution.id AS institution_id
  FROM author_profiles p, unnest(p.affiliations) AS u(a)
  WHERE u.a.institution.id IN (SELECT institution_id FROM institutions)
), iw AS (
  SELECT DISTINCT aff.institution_id, s.work_id
  FROM aff JOIN authorships s ON aff.author_id = s.author_id WHERE s.work_id IS NOT NULL
), works_per AS (
  SELECT iw.institution_id, count(*) AS works, sum(coalesce(w.cited_by_count, 0)) AS citations
  FROM iw LEFT JOIN works w ON iw.work_id = w.work_id GROUP BY iw.institution_id
), prof AS (
  SELECT institution_id, count(*) AS profiles FROM aff GROUP BY institution_id
)
SELECT i.institution_id, i.display_name,
       coalesce(prof.profiles, 0)::BIGINT AS profiles,
       coalesce(works_per.works, 0)::BIGINT AS works,
       coalesce(works_per.citations, 0)::BIGINT AS citations
FROM institutions i
LEFT JOIN prof ON i.institution_id = prof.institution_id
LEFT JOIN works_per ON i.institution_id = works_per.institution_id
