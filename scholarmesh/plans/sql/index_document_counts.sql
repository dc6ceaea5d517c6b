-- Distinct looked-up papers each index author appears on (nested list, or the
-- single-quoted text form when the list is null); 0 when none.
WITH ids AS (
  SELECT DISTINCT nullif(string_split(coredata.dc_identifier, ':')[-1], '') AS index_author_id
  FROM index_authors WHERE nullif(string_split(coredata.dc_identifier, ':')[-1], '') IS NOT NULL
), lists AS (
  SELECT trim(prism_doi) AS doi,
         CASE WHEN author IS NOT NULL THEN list_transform(author, lambda a: a.authid)
              ELSE list_transform(
                     TRY_CAST(json(replace(regexp_replace(author_text, '([:\[,{]\s*)None(\s*[,}\]])', '\1null\2', 'g'),
                                           '''', '"')) AS STRUCT(authid VARCHAR)[]),
                     lambda a: a.authid) END AS authids
  FROM index_papers
), on_paper AS (
  SELECT DISTINCT unnest(authids) AS index_author_id, doi FROM lists
)
SELECT ids.index_author_id, count(p.doi) AS n_papers
FROM ids LEFT JOIN on_paper p ON ids.index_author_id = p.index_author_id
GROUP BY ids.index_author_id
