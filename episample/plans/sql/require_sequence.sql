-- Metadata rows whose strain has a passing dataset sequence (strict screen at 2058 called bases).
SELECT line_no, strain FROM genome_meta
WHERE strain IN (SELECT split_part(header, '|', 1) FROM seq_records
                 WHERE batch = 'dataset' AND length(replace(replace(sequence, 'N', ''), '-', '')) > 2058)
