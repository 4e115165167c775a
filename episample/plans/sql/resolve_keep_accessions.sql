-- Kept names with the accession of their first metadata row (prefix ignored), or not found.
WITH names AS (
  SELECT DISTINCT regexp_replace(line, '^\s+|\s+$', '', 'g') AS name FROM id_lists
  WHERE list_name = 'keep_names' AND regexp_replace(line, '^\s+|\s+$', '', 'g') <> ''
    AND NOT starts_with(regexp_replace(line, '^\s+|\s+$', '', 'g'), '#')),
m AS (SELECT CASE WHEN starts_with(strain, 'hCoV-19/') THEN substr(strain, 9) ELSE strain END AS name, line_no, gisaid_epi_isl
      FROM genome_meta),
f AS (SELECT name, arg_min(gisaid_epi_isl, line_no) AS accession FROM m WHERE name IN (SELECT name FROM names) GROUP BY name)
SELECT n.name, f.accession, f.name IS NOT NULL AS found FROM names n LEFT JOIN f ON n.name = f.name
