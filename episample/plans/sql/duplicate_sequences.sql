-- Second and later passing sequences of an id, both batches.
WITH p AS (
  SELECT line_no, replace(split_part(replace(header, 'hCoV-19/', ''), '|', 1), ' ', '') AS id
  FROM seq_records WHERE length(replace(replace(sequence, 'N', ''), '-', '')) >= 2058),
f AS (SELECT id, min(line_no) AS first_line_no FROM p GROUP BY id)
SELECT p.line_no, p.id, f.first_line_no FROM p JOIN f ON p.id = f.id WHERE p.line_no > f.first_line_no
