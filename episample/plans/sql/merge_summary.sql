-- Incoming sequences per merge status (zeros included) and the existing dataset size.
WITH s AS (
  SELECT line_no, batch, replace(split_part(replace(header, 'hCoV-19/', ''), '|', 1), ' ', '') AS id,
         length(replace(replace(sequence, 'N', ''), '-', '')) >= 2058 AS passes
  FROM seq_records),
known AS (SELECT DISTINCT id FROM s WHERE batch = 'dataset' AND passes),
firsts AS (SELECT id, min(line_no) AS first_line FROM s WHERE batch = 'incoming' AND passes GROUP BY id),
st AS (SELECT CASE WHEN NOT s.passes THEN 'partial' WHEN s.id IN (SELECT id FROM known) THEN 'known'
                   WHEN s.line_no > f.first_line THEN 'duplicate' ELSE 'new' END AS status
       FROM s LEFT JOIN firsts f ON s.id = f.id WHERE s.batch = 'incoming'),
names AS (SELECT * FROM (VALUES ('partial'), ('known'), ('duplicate'), ('new')) t(status))
SELECT n.status, CAST(count(st.status) AS BIGINT) AS records FROM names n LEFT JOIN st ON n.status = st.status GROUP BY n.status
UNION ALL
SELECT 'existing', CAST(count(*) AS BIGINT) FROM seq_records WHERE batch = 'dataset'
