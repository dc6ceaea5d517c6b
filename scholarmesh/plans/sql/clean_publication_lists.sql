-- List rows with one DOI and one title, tied to the researcher of an accepted file.
WITH f AS (
  SELECT DISTINCT file_name, regexp_replace(file_name, '\.[^.]*$', '') AS stem FROM publication_lists
), lab AS (
  SELECT file_name, string_split(stem, '_')[-1] AS index_author_id,
         regexp_replace(stem, '_[^_]*$', '') AS researcher_label
  FROM f WHERE len(string_split(stem, '_')) >= 2
), rows AS (
  SELECT p.file_name, p.row_no,
         coalesce(nullif(trim(p.doi), ''), nullif(trim(p.prism_doi), '')) AS doi,
         CASE WHEN p.dc_title IS NOT NULL AND p.dc_title <> '' THEN p.dc_title ELSE p.title END AS title
  FROM publication_lists p
)
SELECT r.file_name, r.row_no, lab.researcher_label, lab.index_author_id, r.doi, r.title
FROM rows r JOIN lab ON r.file_name = lab.file_name
WHERE r.doi IS NOT NULL
