-- Researcher label, title text and output name of each accepted list file.
WITH f AS (
  SELECT DISTINCT file_name, regexp_replace(file_name, '\.[^.]*$', '') AS stem FROM publication_lists
), ok AS (
  SELECT file_name, stem, string_split(stem, '_') AS pieces FROM f WHERE len(string_split(stem, '_')) >= 2
), lab AS (
  SELECT file_name, pieces[-1] AS index_author_id,
         translate(regexp_replace(stem, '_[^_]*$', ''), '/\', '__') AS researcher_label
  FROM ok
)
SELECT file_name, researcher_label, index_author_id,
       'Researcher: ' || researcher_label AS title,
       researcher_label || '_' || index_author_id || '_crosswalk.xlsx' AS out_name
FROM lab
