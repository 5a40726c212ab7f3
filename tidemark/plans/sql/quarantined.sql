-- Log rows flattening must not use, with the first rule broken; n-1 of n copies are redelivered.
WITH r AS (
  SELECT seq, batch_id, op,
    CASE WHEN op IS NULL THEN 'op_null'
         WHEN op NOT IN ('c', 'u', 'd') THEN 'op_unknown'
         WHEN (op IN ('c', 'u') AND after IS NULL) OR (op = 'd' AND before IS NULL) THEN 'image_missing'
         WHEN (op IN ('c', 'u') AND after.trip_id IS NULL) OR (op = 'd' AND before.trip_id IS NULL) THEN 'key_missing'
    END AS reason,
    row_number() OVER (PARTITION BY seq) AS copy
  FROM trip_changes
)
SELECT seq, batch_id, op, coalesce(reason, 'redelivered') AS reason
FROM r WHERE reason IS NOT NULL OR copy > 1
