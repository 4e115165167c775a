-- Divisions of Vastoria to their codes ('' when unknown); other countries NULL.
WITH s AS (SELECT name, min(code) AS code FROM places WHERE kind = 'division' AND parent_code = 'VST' GROUP BY name)
SELECT g.line_no, g.division, CASE WHEN g.country = 'Vastoria' THEN coalesce(s.code, '') END AS code
FROM genome_meta g LEFT JOIN s ON trim(g.division) = s.name
