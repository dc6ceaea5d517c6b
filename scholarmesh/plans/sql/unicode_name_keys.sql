-- Discovery key of every profile name (display name and each alternative).
WITH n AS (
  SELECT id, 'display' AS name_kind, display_name AS name FROM author_profiles WHERE display_name IS NOT NULL
  UNION ALL
  SELECT id, 'alias', x FROM (SELECT id, unnest(display_name_alternatives) AS x FROM author_profiles) WHERE x IS NOT NULL
)
SELECT TRY_CAST(regexp_extract(id, 'A([0-9]+)[^A]*$', 1) AS BIGINT) AS author_id, name_kind, name,
  regexp_replace(regexp_replace(replace(replace(strip_accents(lower(regexp_replace(name, '^\s+|\s+$', '', 'g'))),
    '-', ' '), '‐', ' '), '[^\p{L}\p{N}\s]', '', 'g'), '\s+', ' ', 'g') AS name_key
FROM n
