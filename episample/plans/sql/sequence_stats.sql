-- Length, called bases and percentage missing of every sequence.
SELECT line_no, CAST(length(sequence) AS BIGINT) AS length,
       CAST(length(replace(replace(sequence, 'N', ''), '-', '')) AS BIGINT) AS called,
       CASE WHEN length(sequence) > 0
            THEN 100.0 * (length(sequence) - length(replace(replace(sequence, 'N', ''), '-', ''))) / length(sequence) END AS missing_pct
FROM seq_records
