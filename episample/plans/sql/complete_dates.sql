-- Rows whose collection date is a valid full calendar date, with the parsed day.
SELECT line_no, strain, date, CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS collection_day
FROM genome_meta
WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL
