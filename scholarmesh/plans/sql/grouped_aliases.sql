-- Aliases of each author as a sorted list and a ', '-joined display string.
WITH g AS (
  SELECT author_id, list_sort(list(alias)) AS aliases
  FROM author_aliases WHERE alias IS NOT NULL GROUP BY author_id
)
SELECT a.author_id,
       coalesce(g.aliases, []::VARCHAR[]) AS aliases,
       CASE WHEN len(coalesce(g.aliases, []::VARCHAR[])) > 0 THEN array_to_string(g.aliases, ', ') END AS alias_text
FROM authors a LEFT JOIN g ON a.author_id = g.author_id
