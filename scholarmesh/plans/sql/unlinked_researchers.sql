-- Distinct researchers of roster rows without an author link.
SELECT DISTINCT researcher_id, full_name
FROM roster
WHERE author_url IS NULL OR regexp_replace(author_url, '^\s+|\s+$', '', 'g') = ''
