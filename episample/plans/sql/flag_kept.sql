-- Every metadata row flagged when its id is on the keep list.
WITH keep AS (
  SELECT DISTINCT regexp_replace(line, '^\s+|\s+$', '', 'g') AS id FROM id_lists
  WHERE list_name = 'keep' AND regexp_replace(line, '^\s+|\s+$', '', 'g') <> ''
    AND NOT starts_with(regexp_replace(line, '^\s+|\s+$', '', 'g'), '#'))
SELECT line_no, coalesce(gisaid_epi_isl IN (SELECT id FROM keep), false) AS is_kept FROM genome_meta
