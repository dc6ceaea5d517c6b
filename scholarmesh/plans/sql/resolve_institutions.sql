-- Best catalog institution per cleaned roster employer: containment of the key's
-- tokens in the display name's tokens, fewest extra tokens, then lowest id.
WITH keys AS (
  SELECT DISTINCT regexp_replace(regexp_replace(regexp_replace(institution, '\([^)]*\)', '', 'g'),
                                                '[,/\-].*$', '', 's'), '^\s+|\s+$', '', 'g') AS institution_key
  FROM roster WHERE institution IS NOT NULL
), q AS (
  SELECT institution_key,
    list_distinct(list_filter(string_split(regexp_replace(regexp_replace(replace(replace(strip_accents(lower(
      regexp_replace(institution_key, '^\s+|\s+$', '', 'g'))), '-', ' '), '‐', ' '), '[^\p{L}\p{N}\s]', '', 'g'),
      '\s+', ' ', 'g'), ' '), lambda x: x <> '')) AS q_tokens
  FROM keys
), i AS (
  SELECT institution_id,
    list_distinct(list_filter(string_split(regexp_replace(regexp_replace(replace(replace(strip_accents(lower(
      regexp_replace(display_name, '^\s+|\s+$', '', 'g'))), '-', ' '), '‐', ' '), '[^\p{L}\p{N}\s]', '', 'g'),
      '\s+', ' ', 'g'), ' '), lambda x: x <> '')) AS n_tokens
  FROM institutions
), hits AS (
  SELECT q.institution_key, i.institution_id,
         row_number() OVER (PARTITION BY q.institution_key
                            ORDER BY len(list_filter(i.n_tokens, lambda x: NOT list_contains(q.q_tokens, x))),
                                     i.institution_id) AS r
  FROM q JOIN i ON len(q.q_tokens) > 0 AND list_has_all(i.n_tokens, q.q_tokens)
)
SELECT q.institution_key, h.institution_id,
       CASE WHEN h.institution_id IS NOT NULL THEN 'RESOLVED' ELSE 'MANUAL_REQUIRED' END AS status
FROM q LEFT JOIN hits h ON q.institution_key = h.institution_key AND h.r = 1
