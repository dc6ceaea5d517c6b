-- DOI-linking match key of every catalog author name.
SELECT author_id, display_name,
  regexp_replace(strip_accents(regexp_replace(regexp_replace(
    replace(replace(replace(lower(regexp_replace(coalesce(display_name, ''), '^\s+|\s+$', '', 'g')),
                            '-', ' '), '‐', ' '), '⁎', ' '),
    '[^\p{L}\p{N}_\s]', '', 'g'), '\s+', ' ', 'g')), '[^\x00-\x7F]', '', 'g') AS name_key
FROM authors
