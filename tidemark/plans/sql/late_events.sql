-- Events landed after their event week, one row per seq.
SELECT DISTINCT seq, coalesce(after.trip_id, before.trip_id) AS trip_id, op,
       (1 + floor((ts_ms - 1704067200000) / 604800000))::BIGINT AS week, batch_id,
       (batch_id - (1 + floor((ts_ms - 1704067200000) / 604800000)))::BIGINT AS batches_late,
       epoch_ms(ts_ms) AS event_ts
FROM trip_changes
WHERE batch_id > 1 + floor((ts_ms - 1704067200000) / 604800000)
