-- List rows that cannot enter the crosswalk, first failing reason.
WITH tagged AS (
  SELECT file_name, row_no,
    CASE
      WHEN len(string_split(regexp_replace(file_name, '\.[^.]*$', ''), '_')) < 2 THEN 'bad_file_name'
      WHEN coalesce(nullif(trim(doi), ''), nullif(trim(prism_doi), '')) IS NULL THEN 'no_doi'
    END AS reason
  FROM publication_lists
)
SELECT * FROM tagged WHERE reason IS NOT NULL
