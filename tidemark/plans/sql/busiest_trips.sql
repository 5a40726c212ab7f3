WITH k AS (
  SELECT coalesce(after.trip_id, before.trip_id) AS trip_id, count(DISTINCT seq)::BIGINT AS events,
         epoch_ms(min(ts_ms)) AS first_ts, epoch_ms(max(ts_ms)) AS last_ts
  FROM trip_changes WHERE coalesce(after.trip_id, before.trip_id) IS NOT NULL GROUP BY 1
)
SELECT * FROM (
  SELECT (row_number() OVER (ORDER BY events DESC, trip_id))::INT AS rank, trip_id, events, first_ts, last_ts FROM k
) WHERE rank <= 10
