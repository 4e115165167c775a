-- Status of each incoming sequence: partial, known, duplicate or new.
WITH s AS (
  SELECT line_no, batch, replace(split_part(replace(header, 'hCoV-19/', ''), '|', 1), ' ', '') AS id,
         CAST(length(replace(replace(sequence, 'N', ''), '-', '')) AS BIGINT) AS called
  FROM seq_records),
p AS (SELECT *, called >= 2058 AS passes FROM s),
known AS (SELECT DISTINCT id FROM p WHERE batch = 'dataset' AND passes),
firsts AS (SELECT id, min(line_no) AS first_line FROM p WHERE batch = 'incoming' AND passes GROUP BY id)
SELECT p.line_no, p.id,
       CASE WHEN NOT p.passes THEN 'partial'
            WHEN p.id IN (SELECT id FROM known) THEN 'known'
            WHEN p.line_no > f.first_line THEN 'duplicate'
            ELSE 'new' END AS status,
       p.called
FROM p LEFT JOIN firsts f ON p.id = f.id
WHERE p.batch = 'incoming'
