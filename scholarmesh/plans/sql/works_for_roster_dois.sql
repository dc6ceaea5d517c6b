-- Works whose trimmed DOI equals some trimmed roster DOI, each work once.
SELECT w.*
FROM works w
WHERE trim(w.doi) IN (SELECT trim(doi) FROM roster WHERE doi IS NOT NULL)
