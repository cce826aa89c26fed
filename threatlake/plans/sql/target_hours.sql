WITH last AS (
    SELECT greatest(max(date_trunc('hour', (timestamp AT TIME ZONE 'UTC'))), date_trunc('hour', TIMESTAMP '2026-10-20 23:30:00')) AS last FROM auth_attempts
)
SELECT CAST(h AS INTEGER) AS horizon_hours, last + h * INTERVAL 1 HOUR AS hour_target
FROM last, range(1, 25) r(h)
