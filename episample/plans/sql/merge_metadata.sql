-- Existing rows, then incoming rows whose strain is new.
SELECT line_no, 'old' AS origin, strain, date, country FROM genome_meta
UNION ALL
SELECT line_no, 'new' AS origin, strain, date, country FROM meta_incoming i
WHERE NOT EXISTS (SELECT 1 FROM genome_meta g WHERE g.strain IS NOT DISTINCT FROM i.strain)
