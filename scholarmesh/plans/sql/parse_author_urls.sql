-- Prefilled author links coerced to numeric author IDs; malformed links give null.
WITH d AS (
  SELECT DISTINCT researcher_id, author_url FROM roster WHERE author_url IS NOT NULL
), t AS (
  SELECT *, regexp_replace(string_split(author_url, '/')[-1], '^[Aa]', '') AS tail FROM d
)
SELECT researcher_id, author_url,
       CASE WHEN regexp_matches(tail, '^[0-9]+(\.0+)?$')
            THEN TRY_CAST(regexp_extract(tail, '^([0-9]+)', 1) AS BIGINT) END AS author_id
FROM t
