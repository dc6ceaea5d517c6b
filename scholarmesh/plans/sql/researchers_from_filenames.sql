-- Label, index author ID and folded surnames of each accepted list file.
WITH f AS (
  SELECT DISTINCT file_name, regexp_replace(file_name, '\.[^.]*$', '') AS stem FROM publication_lists
), p AS (
  SELECT file_name, stem, string_split(stem, '_') AS pieces, string_split(lower(strip_accents(stem)), '_') AS folded
  FROM f WHERE len(string_split(stem, '_')) >= 2
)
SELECT file_name,
       regexp_replace(stem, '_[^_]*$', '') AS researcher_label,
       pieces[-1] AS index_author_id,
       CASE WHEN len(pieces) - 1 > 2 THEN folded[len(pieces) - 2:len(pieces) - 1]
            ELSE folded[len(pieces) - 1:len(pieces) - 1] END AS surnames
FROM p
