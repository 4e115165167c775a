-- Whole fetched records (ending in '//', with an ACCESSION and an ORIGIN) of the target
-- taxon whose sequence -- the ORIGIN letters without digits or spaces -- has 2500 to 3500
-- bases.
WITH parsed AS (
  SELECT record_no,
         nullif(trim(regexp_extract(record_text, '(?m)^\s+ORGANISM\s+(.*)$', 1)), '') AS organism,
         CAST(length(regexp_replace(regexp_extract(record_text, '(?s)\nORIGIN[^\n]*\n(.*?)(?:\n//|$)', 1),
                                    '[\s0-9]', '', 'g')) AS BIGINT) AS length,
         ends_with(rtrim(record_text), '//')
           AND regexp_matches(record_text, '(?m)^ACCESSION\s+\S')
           AND regexp_matches(record_text, '(?m)^ORIGIN') AS whole
  FROM genbank_flat
)
SELECT record_no, organism, length
FROM parsed
WHERE whole AND organism = 'Ember respiratory virus 2' AND length BETWEEN 2500 AND 3500
