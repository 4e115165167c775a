-- Headers without the database prefix, cut at the first '|', spaces removed.
SELECT line_no, replace(split_part(replace(header, 'hCoV-19/', ''), '|', 1), ' ', '') AS id FROM seq_records
