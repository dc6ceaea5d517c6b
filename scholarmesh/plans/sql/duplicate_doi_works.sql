-- Trimmed DOIs carried by two or more works.
SELECT trim(doi) AS doi, count(*) AS n_works, list_sort(list(work_id)) AS work_ids
FROM works
WHERE doi IS NOT NULL
GROUP BY trim(doi)
HAVING count(*) >= 2
