WITH ev AS (
  SELECT CASE WHEN op = 'd' THEN before.trip_id ELSE after.trip_id END AS trip_id, ts_ms, seq, op
  FROM trip_changes
  WHERE (op IN ('c', 'u') AND after IS NOT NULL AND after.trip_id IS NOT NULL)
     OR (op = 'd' AND before IS NOT NULL AND before.trip_id IS NOT NULL)
),
x AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY ts_ms DESC, seq DESC) AS r FROM ev) WHERE r = 1),
c AS (SELECT trip_id, max(ts_ms) AS last_ms FROM ev WHERE op <> 'd' GROUP BY trip_id)
SELECT x.trip_id, epoch_ms(x.ts_ms) AS deleted_at, epoch_ms(c.last_ms) AS last_change_at
FROM x JOIN c USING (trip_id) WHERE x.op = 'd'
