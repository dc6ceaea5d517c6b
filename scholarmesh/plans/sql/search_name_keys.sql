-- Search names per researcher for the catalog and the index.
WITH d AS (
  SELECT DISTINCT researcher_id, given_name, surname_1, surname_2
  FROM roster WHERE researcher_id IS NOT NULL
), c AS (
  SELECT *,
    regexp_replace(regexp_replace(given_name, '\([^)]*\)', '', 'g'), '^\s+|\s+$', '', 'g') AS g,
    nullif(regexp_replace(regexp_replace(surname_1, '\([^)]*\)', '', 'g'), '^\s+|\s+$', '', 'g'), '') AS s1,
    nullif(regexp_replace(regexp_replace(surname_2, '\([^)]*\)', '', 'g'), '^\s+|\s+$', '', 'g'), '') AS s2
  FROM d
)
SELECT researcher_id, given_name, surname_1, surname_2,
       CASE WHEN given_name IS NULL AND surname_1 IS NULL THEN NULL
            ELSE concat_ws(' ', given_name, surname_1) END AS catalog_query,
       g AS index_given,
       nullif(concat_ws(' ', s1, s2), '') AS index_surnames
FROM c
