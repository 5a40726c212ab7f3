-- Update events from the usable correction rules against the distinct current legacy rows.
WITH c AS (SELECT DISTINCT * FROM trip_history WHERE is_current),
r AS (SELECT *, lower(trim(field)) AS f FROM corrections WHERE lower(trim(field)) IN ('fare_amount', 'trip_distance', 'pickup_zip', 'dropoff_zip') AND delta IS NOT NULL),
m AS (
  SELECT c.*, r.rule_id, r.priority, r.delta, r.ts_ms, r.f,
         row_number() OVER (PARTITION BY c.trip_id, c.tpep_pickup_datetime, c.tpep_dropoff_datetime, c.fare_amount, c.trip_distance,
                            c.pickup_zip, c.dropoff_zip, c.valid_from, c.valid_to, c.is_current ORDER BY r.priority, r.rule_id) AS w
  FROM c JOIN r ON (r.pickup_zip IS NULL OR r.pickup_zip = c.pickup_zip) AND (r.dropoff_zip IS NULL OR r.dropoff_zip = c.dropoff_zip)
)
SELECT 'u' AS op,
       struct_pack(trip_id := trip_id, tpep_pickup_datetime := tpep_pickup_datetime, tpep_dropoff_datetime := tpep_dropoff_datetime,
                   fare_amount := fare_amount, trip_distance := trip_distance, pickup_zip := pickup_zip, dropoff_zip := dropoff_zip) AS before,
       struct_pack(trip_id := trip_id, tpep_pickup_datetime := tpep_pickup_datetime, tpep_dropoff_datetime := tpep_dropoff_datetime,
         fare_amount := CASE WHEN f = 'fare_amount' THEN fare_amount + delta ELSE fare_amount END,
         trip_distance := CASE WHEN f = 'trip_distance' THEN trip_distance + delta ELSE trip_distance END,
         pickup_zip := CASE WHEN f = 'pickup_zip' THEN (pickup_zip::DOUBLE + delta)::BIGINT::VARCHAR ELSE pickup_zip END,
         dropoff_zip := CASE WHEN f = 'dropoff_zip' THEN (dropoff_zip::DOUBLE + delta)::BIGINT::VARCHAR ELSE dropoff_zip END) AS after,
       ts_ms, rule_id
FROM m WHERE w = 1
