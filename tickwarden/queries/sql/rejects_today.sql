SELECT * EXCLUDE (id, observed_at, expected_range_min, expected_range_max)
FROM quality_rejects
WHERE created_at > TIMESTAMPTZ '2025-11-05 00:00:00+00'
