WITH RECURSIVE keyed AS (
  SELECT DISTINCT sha256(concat_ws('|', strftime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S'), strftime(tpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S'),
      trip_distance, fare_amount, pickup_zip, dropoff_zip)) AS trip_id,
    tpep_pickup_datetime, tpep_dropoff_datetime, fare_amount, trip_distance, pickup_zip::VARCHAR AS pickup_zip, dropoff_zip::VARCHAR AS dropoff_zip
  FROM trips
), facts AS (
  SELECT * FROM keyed QUALIFY count(*) OVER (PARTITION BY trip_id) = 1
), rules AS (
  SELECT *, lower(trim(field)) AS f, dense_rank() OVER (ORDER BY date_trunc('month', make_timestamp(ts_ms * 1000))) AS month
  FROM corrections
  WHERE delta IS NOT NULL AND lower(trim(field)) IN ('fare_amount', 'trip_distance', 'pickup_zip', 'dropoff_zip')
), states AS (
  SELECT 0 AS month, NULL::BIGINT AS opened, * FROM facts
  UNION ALL
  SELECT month + 1,
    CASE WHEN new_fare IS DISTINCT FROM fare_amount OR new_distance IS DISTINCT FROM trip_distance
      OR new_pickup IS DISTINCT FROM pickup_zip OR new_dropoff IS DISTINCT FROM dropoff_zip THEN r.ts_ms END,
    trip_id, tpep_pickup_datetime, tpep_dropoff_datetime, new_fare, new_distance, new_pickup, new_dropoff
  FROM (
    SELECT *,
      CASE r.f WHEN 'fare_amount' THEN fare_amount + r.delta ELSE fare_amount END AS new_fare,
      CASE r.f WHEN 'trip_distance' THEN trip_distance + r.delta ELSE trip_distance END AS new_distance,
      CASE r.f WHEN 'pickup_zip' THEN trunc(pickup_zip::DOUBLE + r.delta)::BIGINT::VARCHAR ELSE pickup_zip END AS new_pickup,
      CASE r.f WHEN 'dropoff_zip' THEN trunc(dropoff_zip::DOUBLE + r.delta)::BIGINT::VARCHAR ELSE dropoff_zip END AS new_dropoff
    FROM (
      SELECT s.*, list_extract(list_sort(list_filter((SELECT list({'p': priority, 'i': rule_id, 'm': month, 'f': f, 'delta': delta, 'ts_ms': ts_ms, 'a': pickup_zip, 'b': dropoff_zip}) FROM rules),
        lambda r: r.m = s.month + 1 AND (r.a IS NULL OR r.a = s.pickup_zip) AND (r.b IS NULL OR r.b = s.dropoff_zip))), 1) AS r
      FROM states s
      WHERE s.month < (SELECT max(month) FROM rules)
    )
  )
)
SELECT trip_id, tpep_pickup_datetime, tpep_dropoff_datetime, fare_amount, trip_distance, pickup_zip, dropoff_zip,
  make_timestamp(opened * 1000) AT TIME ZONE 'UTC' AS valid_from,
  make_timestamp(lead(opened) OVER w * 1000) AT TIME ZONE 'UTC' AS valid_to,
  lead(opened) OVER w IS NULL AS is_current
FROM states WHERE opened IS NOT NULL
WINDOW w AS (PARTITION BY trip_id ORDER BY month)
