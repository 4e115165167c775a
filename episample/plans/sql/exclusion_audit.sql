-- Ids removed from or forced into a case-weighted sample, with the reason. Metadata ids
-- are the non-blank gisaid_epi_isl values other than '?'; list ids are stripped lines,
-- blank and '#' lines dropped. A passing sequence is a dataset record whose header, cut
-- at the first '|', is the row's strain and that has more than 2058 called bases.
WITH ids AS (
  SELECT DISTINCT list_name, regexp_replace(line, '^\s+|\s+$', '', 'g') AS id
  FROM id_lists
  WHERE regexp_replace(line, '^\s+|\s+$', '', 'g') <> ''
    AND NOT starts_with(regexp_replace(line, '^\s+|\s+$', '', 'g'), '#')
), meta AS (
  SELECT gisaid_epi_isl AS id, strain FROM genome_meta
  WHERE gisaid_epi_isl IS NOT NULL AND trim(gisaid_epi_isl) <> '' AND gisaid_epi_isl <> '?'
), passing AS (
  SELECT DISTINCT split_part(header, '|', 1) AS strain FROM seq_records
  WHERE batch = 'dataset' AND length(replace(replace(sequence, 'N', ''), '-', '')) > 2058
)
SELECT DISTINCT id, reason FROM (
  SELECT id, 'remove_list' AS reason FROM ids
  WHERE list_name = 'remove' AND id IN (SELECT id FROM meta)
  UNION ALL
  SELECT id, 'keep_not_found' FROM ids
  WHERE list_name = 'keep' AND id NOT IN (SELECT id FROM meta)
  UNION ALL
  SELECT id, 'forced_in' FROM ids
  WHERE list_name = 'keep' AND id IN (SELECT id FROM meta)
  UNION ALL
  SELECT id, 'no_sequence' FROM meta
  WHERE id NOT IN (SELECT m.id FROM meta m JOIN passing p ON m.strain = p.strain)
)
