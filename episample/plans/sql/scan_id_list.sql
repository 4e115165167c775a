-- Distinct ids per list: stripped lines, blank and '#' lines dropped.
SELECT DISTINCT list_name, regexp_replace(line, '^\s+|\s+$', '', 'g') AS id
FROM id_lists
WHERE regexp_replace(line, '^\s+|\s+$', '', 'g') <> '' AND NOT starts_with(regexp_replace(line, '^\s+|\s+$', '', 'g'), '#')
