-- Works whose DOI cannot serve as a join key, first matching reason.
WITH shared AS (
  SELECT trim(doi) AS t, count(*) AS n FROM works WHERE doi IS NOT NULL GROUP BY trim(doi)
), tagged AS (
  SELECT w.work_id, w.doi,
    CASE
      WHEN w.doi IS NULL OR trim(w.doi) = '' THEN 'no_doi'
      WHEN NOT regexp_matches(trim(w.doi), '^10\..*/') THEN 'bad_doi'
      WHEN w.doi <> lower(w.doi) THEN 'not_lower'
      WHEN s.n > 1 THEN 'shared'
    END AS reason
  FROM works w LEFT JOIN shared s ON trim(w.doi) = s.t
)
SELECT * FROM tagged WHERE reason IS NOT NULL
