SELECT * FROM trip_history
WHERE valid_from <= TIMESTAMPTZ '2023-10-01 00:00:00+00'
  AND (valid_to IS NULL OR valid_to > TIMESTAMPTZ '2023-10-01 00:00:00+00')
