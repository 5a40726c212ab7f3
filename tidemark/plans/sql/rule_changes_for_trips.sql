-- Update events from the usable correction rules against the distinct keyed trip images.
WITH k AS (
  SELECT DISTINCT struct_pack(
           trip_id := sha256(concat_ws('|', strftime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S'),
                          strftime(tpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S'),
                          trip_distance::VARCHAR, fare_amount::VARCHAR, pickup_zip::VARCHAR, dropoff_zip::VARCHAR)),
           tpep_pickup_datetime := tpep_pickup_datetime, tpep_dropoff_datetime := tpep_dropoff_datetime,
           fare_amount := fare_amount, trip_distance := trip_distance,
           pickup_zip := pickup_zip::VARCHAR, dropoff_zip := dropoff_zip::VARCHAR) AS img
  FROM trips
),
r AS (SELECT *, lower(trim(field)) AS f FROM corrections WHERE lower(trim(field)) IN ('fare_amount', 'trip_distance', 'pickup_zip', 'dropoff_zip') AND delta IS NOT NULL),
m AS (
  SELECT k.img, r.*, row_number() OVER (PARTITION BY k.img ORDER BY r.priority, r.rule_id) AS w
  FROM k JOIN r ON (r.pickup_zip IS NULL OR r.pickup_zip = k.img.pickup_zip) AND (r.dropoff_zip IS NULL OR r.dropoff_zip = k.img.dropoff_zip)
)
SELECT 'u' AS op, img AS before,
       struct_pack(trip_id := img.trip_id, tpep_pickup_datetime := img.tpep_pickup_datetime, tpep_dropoff_datetime := img.tpep_dropoff_datetime,
         fare_amount := CASE WHEN f = 'fare_amount' THEN img.fare_amount + delta ELSE img.fare_amount END,
         trip_distance := CASE WHEN f = 'trip_distance' THEN img.trip_distance + delta ELSE img.trip_distance END,
         pickup_zip := CASE WHEN f = 'pickup_zip' THEN (img.pickup_zip::DOUBLE + delta)::BIGINT::VARCHAR ELSE img.pickup_zip END,
         dropoff_zip := CASE WHEN f = 'dropoff_zip' THEN (img.dropoff_zip::DOUBLE + delta)::BIGINT::VARCHAR ELSE img.dropoff_zip END) AS after,
       ts_ms, rule_id
FROM m WHERE w = 1
