-- One flat row per index author record.
SELECT nullif(string_split(coredata.dc_identifier, ':')[-1], '') AS index_author_id,
       coredata.prism_url AS url,
       author_profile.preferred_name.given_name AS given_name,
       author_profile.preferred_name.surname AS surname,
       TRY_CAST(trim(coredata.document_count) AS BIGINT) AS document_count,
       TRY_CAST(trim(coredata.cited_by_count) AS BIGINT) AS cited_by_count,
       TRY_CAST(trim(coredata.citation_count) AS BIGINT) AS citation_count,
       TRY_CAST(trim(author_profile.publication_range."start") AS INTEGER) AS publication_start,
       author_profile.affiliation_current.affiliation.ip_doc.afdispname AS affiliation
FROM index_authors
