-- Length, called bases (not 'N' or '-') and the lenient screen at 2940 bases, 30% missing.
SELECT line_no, CAST(length(sequence) AS BIGINT) AS length,
       CAST(length(replace(replace(sequence, 'N', ''), '-', '')) AS BIGINT) AS called,
       length(replace(replace(sequence, 'N', ''), '-', '')) >= 2940 - CAST(floor(2940 * 30 / 100.0) AS INTEGER) AS passes
FROM seq_records
