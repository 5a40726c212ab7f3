WITH ev AS (
  SELECT DISTINCT ON (seq) CASE op WHEN 'd' THEN before.trip_id ELSE after.trip_id END AS k, ts_ms, seq, CASE WHEN op <> 'd' THEN after END AS img
  FROM trip_changes
  WHERE (op IN ('c', 'u') AND after.trip_id IS NOT NULL) OR (op = 'd' AND before.trip_id IS NOT NULL)
), months AS (
  SELECT m::DATE AS month, (m + INTERVAL 1 MONTH)::TIMESTAMP AS ends FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-07-01', INTERVAL 1 MONTH) t(m)
), states AS (
  SELECT month, 'closing' AS side, img FROM ev JOIN months ON ts_ms < epoch_ms(ends)
  QUALIFY row_number() OVER (PARTITION BY month, k ORDER BY ts_ms DESC, seq DESC) = 1
  UNION ALL
  SELECT month, 'final', img FROM months, (SELECT * FROM ev QUALIFY row_number() OVER (PARTITION BY k ORDER BY ts_ms DESC, seq DESC) = 1)
)
SELECT month, img.pickup_zip AS pickup_zip,
  count(*) FILTER (side = 'closing') AS closing_trips, coalesce(sum(img.fare_amount) FILTER (side = 'closing'), 0) AS closing_fare,
  count(*) FILTER (side = 'final') AS final_trips, coalesce(sum(img.fare_amount) FILTER (side = 'final'), 0) AS final_fare
FROM states
WHERE date_trunc('month', img.tpep_pickup_datetime AT TIME ZONE 'UTC')::DATE = month
GROUP BY month, img.pickup_zip
