-- Every pair of countries on a work, once for each work.
WITH places AS (
  SELECT DISTINCT TRY_CAST(regexp_extract(p.id, 'A([0-9]+)$', 1) AS BIGINT) AS author_id, i.country_code
  FROM author_profiles p, unnest(p.affiliations) AS u(a), institutions i
  WHERE i.institution_id = a.institution.id AND i.country_code IS NOT NULL
), on_work AS (
  SELECT DISTINCT work_id, country_code FROM authorships JOIN places USING (author_id)
)
SELECT x.country_code AS country_a, y.country_code AS country_b, count(*) AS works,
       CAST(sum(coalesce(w.cited_by_count, 0)) AS BIGINT) AS citations
FROM on_work x JOIN on_work y ON x.work_id = y.work_id AND x.country_code < y.country_code
JOIN works w ON w.work_id = x.work_id
GROUP BY ALL
