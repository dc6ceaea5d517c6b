-- Distinct trimmed, non-empty roster DOIs with the number of roster rows naming each.
SELECT trim(doi) AS doi, count(*) AS n_rows
FROM roster
WHERE doi IS NOT NULL AND trim(doi) <> ''
GROUP BY trim(doi)
