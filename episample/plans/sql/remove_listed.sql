-- Metadata rows whose id is not on the remove list (NULL ids stay).
WITH r AS (
  SELECT DISTINCT regexp_replace(line, '^\s+|\s+$', '', 'g') AS id FROM id_lists
  WHERE list_name = 'remove' AND regexp_replace(line, '^\s+|\s+$', '', 'g') <> ''
    AND NOT starts_with(regexp_replace(line, '^\s+|\s+$', '', 'g'), '#'))
SELECT line_no, gisaid_epi_isl FROM genome_meta g WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.id = g.gisaid_epi_isl)
