-- Legacy history versions that break the tiling rule.
WITH d AS (SELECT DISTINCT * FROM trip_history),
n AS (
  SELECT *, lead(valid_from) OVER w AS nxt, count(*) OVER (PARTITION BY trip_id) AS cnt,
         row_number() OVER w AS rn
  FROM d WINDOW w AS (PARTITION BY trip_id ORDER BY valid_from, valid_to NULLS LAST)
),
p AS (
  SELECT trip_id, valid_from, 'empty' AS problem FROM n WHERE valid_to = valid_from
  UNION ALL SELECT trip_id, valid_from, 'inverted' FROM n WHERE valid_to < valid_from
  UNION ALL SELECT trip_id, valid_from, 'open_not_last' FROM n WHERE valid_to IS NULL AND rn < cnt
  UNION ALL SELECT trip_id, valid_from, 'gap' FROM n WHERE rn < cnt AND valid_to < nxt
  UNION ALL SELECT trip_id, valid_from, 'overlap' FROM n WHERE rn < cnt AND valid_to > nxt
  UNION ALL SELECT trip_id, valid_from, 'flag_mismatch' FROM n WHERE is_current IS NULL OR is_current <> (valid_to IS NULL)
)
SELECT DISTINCT * FROM p
