-- Fields in which a strain's last re-sent record differs from its first existing one.
WITH o AS (SELECT * FROM genome_meta QUALIFY row_number() OVER (PARTITION BY strain ORDER BY line_no) = 1),
n AS (SELECT * FROM meta_incoming QUALIFY row_number() OVER (PARTITION BY strain ORDER BY line_no DESC) = 1),
ov AS (UNPIVOT (SELECT strain, coalesce(COLUMNS(* EXCLUDE (strain, line_no)), '') FROM o) ON COLUMNS(* EXCLUDE (strain)) INTO NAME field VALUE v),
nv AS (UNPIVOT (SELECT strain, coalesce(COLUMNS(* EXCLUDE (strain, line_no)), '') FROM n) ON COLUMNS(* EXCLUDE (strain)) INTO NAME field VALUE v)
SELECT strain, field, nullif(ov.v, '') AS old_value, nullif(nv.v, '') AS new_value,
       CASE WHEN ov.v = '' THEN 'filled' WHEN nv.v = '' THEN 'emptied' ELSE 'changed' END AS kind
FROM ov JOIN nv USING (strain, field) WHERE ov.v <> nv.v
