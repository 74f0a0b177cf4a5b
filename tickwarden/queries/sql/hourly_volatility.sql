WITH ticks AS (SELECT * FROM {_pooled} WHERE observed_at > TIMESTAMPTZ '2025-11-04 14:30:00+00')
SELECT * EXCLUDE (ticks) FROM {_hours_of_ticks}
