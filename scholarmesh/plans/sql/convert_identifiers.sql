-- Identifier conversions: author URL -> number, index identifier -> digits, DOI -> DOI URL.
SELECT 'author' AS kind, id AS raw,
       nullif(regexp_extract(id, 'A([0-9]+)[^A]*$', 1), '') AS value
FROM author_profiles
UNION ALL
SELECT 'index', coredata.dc_identifier,
       nullif(string_split(coredata.dc_identifier, ':')[-1], '')
FROM index_authors
UNION ALL
SELECT 'doi', doi, 'https://doi.org/' || trim(doi) FROM works WHERE doi IS NOT NULL
