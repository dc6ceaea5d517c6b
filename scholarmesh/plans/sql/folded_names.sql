-- Accent-folded, lower-cased display name of every catalog author.
SELECT author_id, display_name, lower(strip_accents(display_name)) AS folded
FROM authors
