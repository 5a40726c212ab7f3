-- Per landing batch and op: rows, distinct events, distinct trips, late events, event-time bounds.
SELECT batch_id, op, count(*)::BIGINT AS rows, count(DISTINCT seq)::BIGINT AS events,
       count(DISTINCT coalesce(after.trip_id, before.trip_id))::BIGINT AS trips,
       count(DISTINCT CASE WHEN 1 + floor((ts_ms - 1704067200000) / 604800000) < batch_id THEN seq END)::BIGINT AS late,
       epoch_ms(min(ts_ms)) AS min_ts, epoch_ms(max(ts_ms)) AS max_ts
FROM trip_changes GROUP BY batch_id, op
