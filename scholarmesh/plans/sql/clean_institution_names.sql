-- Roster employers with catalog-style and index-style search keys.
WITH d AS (
  SELECT DISTINCT institution, regexp_replace(institution, '\([^)]*\)', '', 'g') AS nb
  FROM roster WHERE institution IS NOT NULL
)
SELECT institution,
       regexp_replace(regexp_replace(nb, '[,/\-].*$', '', 's'), '^\s+|\s+$', '', 'g') AS catalog_key,
       regexp_replace(regexp_replace(nb, ',.*$', '', 's'), '^\s+|\s+$', '', 'g') AS index_key
FROM d
