-- Fetched records whose accession (version removed) is not on the skip ledger; the
-- ledger is the 'skip' list, stripped, blank and '#' lines dropped, versions removed.
WITH rec AS (
  SELECT record_no,
         split_part(regexp_extract(record_text, '(?m)^ACCESSION\s+(\S+)', 1), '.', 1) AS accession
  FROM genbank_flat
), ledger AS (
  SELECT DISTINCT split_part(regexp_replace(line, '^\s+|\s+$', '', 'g'), '.', 1) AS accession
  FROM id_lists
  WHERE list_name = 'skip'
    AND regexp_replace(line, '^\s+|\s+$', '', 'g') <> ''
    AND NOT starts_with(regexp_replace(line, '^\s+|\s+$', '', 'g'), '#')
)
SELECT r.record_no, r.accession
FROM rec r
WHERE r.accession <> ''
  AND NOT EXISTS (SELECT 1 FROM ledger l WHERE l.accession = r.accession)
