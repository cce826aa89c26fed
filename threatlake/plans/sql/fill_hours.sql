WITH hourly AS (
    SELECT date_trunc('hour', (timestamp AT TIME ZONE 'UTC')) AS hour, count(*) AS attack_volume
    FROM auth_attempts GROUP BY 1
), bounds AS (
    SELECT min(hour) AS lo, greatest(max(hour), date_trunc('hour', TIMESTAMP '2026-10-20 23:30:00')) AS hi FROM hourly
), grid AS (
    SELECT unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour FROM bounds WHERE lo IS NOT NULL
), x AS (
    SELECT g.hour, CAST(coalesce(h.attack_volume, 0) AS BIGINT) AS attack_volume,
           CAST(date_diff('hour', (SELECT lo FROM bounds), g.hour) AS BIGINT) AS i,
           (SELECT count(*) FROM grid) AS n
    FROM grid g LEFT JOIN hourly h ON h.hour = g.hour
)
SELECT hour, attack_volume FROM x
