-- Roster rows that cannot be linked, with the first failing rule.
WITH tagged AS (
  SELECT researcher_id, full_name, doi,
    CASE
      WHEN researcher_id IS NULL THEN 'null_id'
      WHEN (full_name IS NULL OR regexp_replace(full_name, '^\s+|\s+$', '', 'g') = '')
           AND (given_name IS NULL OR surname_1 IS NULL) THEN 'no_name'
      WHEN doi IS NULL OR regexp_replace(doi, '^\s+|\s+$', '', 'g') = '' THEN 'no_doi'
      WHEN NOT starts_with(trim(doi), '10.') OR regexp_matches(trim(doi), '\s') THEN 'bad_doi'
    END AS reason
  FROM roster
)
SELECT * FROM tagged WHERE reason IS NOT NULL
