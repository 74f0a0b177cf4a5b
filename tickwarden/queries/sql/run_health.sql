SELECT status, count(*) AS runs
FROM etl_logs
WHERE run_start > TIMESTAMPTZ '2025-11-04 14:30:00+00'
GROUP BY ALL
