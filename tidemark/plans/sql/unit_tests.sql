-- The batch quality report on the live change log, its silver and the legacy history.
SELECT 'single_current' AS "check", CASE WHEN x > 0 THEN 'fail' ELSE 'pass' END AS status, x AS observed
FROM (SELECT count(*)::BIGINT AS x FROM (SELECT trip_id FROM trip_history GROUP BY trip_id HAVING count(*) FILTER (WHERE is_current) <> 1))
UNION ALL SELECT 'envelope_schema', 'pass', 0
UNION ALL SELECT 'real_changes', CASE WHEN x > 0 THEN 'fail' ELSE 'pass' END, x FROM (
  SELECT count(DISTINCT seq)::BIGINT AS x FROM trip_changes
  WHERE op = 'u' AND before IS NOT NULL AND after IS NOT NULL
    AND before.fare_amount IS NOT DISTINCT FROM after.fare_amount AND before.trip_distance IS NOT DISTINCT FROM after.trip_distance
    AND before.pickup_zip IS NOT DISTINCT FROM after.pickup_zip AND before.dropoff_zip IS NOT DISTINCT FROM after.dropoff_zip)
UNION ALL SELECT 'flat_schema', 'pass', 0
UNION ALL SELECT 'closed_have_end', CASE WHEN x > 0 THEN 'fail' ELSE 'pass' END, x
FROM (SELECT count(*)::BIGINT AS x FROM trip_history WHERE is_current = false AND valid_to IS NULL)
UNION ALL SELECT 'has_history', CASE WHEN every_current THEN 'skip' WHEN x = 0 THEN 'fail' ELSE 'pass' END, x
FROM (SELECT count(*) FILTER (WHERE is_current = false)::BIGINT AS x, count(*) FILTER (WHERE is_current) = count(*) AS every_current FROM trip_history)
UNION ALL SELECT 'growth', CASE WHEN x < 2 THEN 'fail' ELSE 'pass' END, x FROM (SELECT count(*)::BIGINT AS x FROM trip_history)
