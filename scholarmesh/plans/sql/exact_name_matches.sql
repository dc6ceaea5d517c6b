-- Tier 1: candidates whose display name or an alternative equals a full name of the
-- researcher after normalising and trimming; a blank key never matches.
WITH q AS (
  SELECT DISTINCT researcher_id,
    list_distinct(list_filter(string_split(regexp_replace(regexp_replace(replace(replace(strip_accents(lower(
      regexp_replace(CASE WHEN given_name IS NULL AND surname_1 IS NULL THEN NULL
                          ELSE concat_ws(' ', given_name, surname_1) END, '^\s+|\s+$', '', 'g'))),
      '-', ' '), '‐', ' '), '[^\p{L}\p{N}\s]', '', 'g'), '\s+', ' ', 'g'), ' '), lambda x: x <> '')) AS q_tokens
  FROM roster WHERE researcher_id IS NOT NULL
), names AS (
  SELECT TRY_CAST(regexp_extract(id, 'A([0-9]+)[^A]*$', 1) AS BIGINT) AS author_id, cited_by_count, n
  FROM (SELECT id, cited_by_count, display_name AS n FROM author_profiles
        UNION ALL
        SELECT id, cited_by_count, unnest(display_name_alternatives) AS n FROM author_profiles)
  WHERE n IS NOT NULL
), nt AS (
  SELECT author_id, cited_by_count,
    list_distinct(list_filter(string_split(regexp_replace(regexp_replace(replace(replace(strip_accents(lower(
      regexp_replace(n, '^\s+|\s+$', '', 'g'))), '-', ' '), '‐', ' '), '[^\p{L}\p{N}\s]', '', 'g'), '\s+', ' ', 'g'),
      ' '), lambda x: x <> '')) AS n_tokens
  FROM names
), hits AS (
  SELECT q.researcher_id, nt.author_id, min(nt.cited_by_count) AS cited_by_count,
         min(len(list_filter(nt.n_tokens, lambda x: NOT list_contains(q.q_tokens, x)))) AS extra_tokens
  FROM q JOIN nt ON len(q.q_tokens) > 0 AND list_has_all(nt.n_tokens, q.q_tokens)
  GROUP BY q.researcher_id, nt.author_id
), ranked AS (
  SELECT researcher_id, author_id, extra_tokens,
         row_number() OVER (PARTITION BY researcher_id
                            ORDER BY extra_tokens, cited_by_count DESC NULLS LAST, author_id) AS search_rank
  FROM hits
),
cand AS (SELECT researcher_id, author_id, search_rank::INTEGER AS search_rank FROM ranked WHERE search_rank <= 25),
rk AS (
  SELECT DISTINCT researcher_id, trim(regexp_replace(regexp_replace(replace(replace(strip_accents(lower(regexp_replace(full_name, '^\s+|\s+$', '', 'g'))), '-', ' '), '‐', ' '), '[^\p{L}\p{N}\s]', '', 'g'), '\s+', ' ', 'g')) AS k
  FROM roster WHERE researcher_id IS NOT NULL AND full_name IS NOT NULL
),
pk AS (
  SELECT DISTINCT author_id, trim(regexp_replace(regexp_replace(replace(replace(strip_accents(lower(regexp_replace(n, '^\s+|\s+$', '', 'g'))), '-', ' '), '‐', ' '), '[^\p{L}\p{N}\s]', '', 'g'), '\s+', ' ', 'g')) AS k FROM names
)
SELECT c.researcher_id, c.author_id, c.search_rank
FROM cand c
WHERE EXISTS (SELECT 1 FROM rk JOIN pk ON rk.k = pk.k
              WHERE rk.researcher_id = c.researcher_id AND pk.author_id = c.author_id AND rk.k <> '')
