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
, levels AS (
    SELECT max(n) AS n,
           avg(attack_volume) FILTER (WHERE i >= n - least(6, n)) AS recent,
           avg(attack_volume) FILTER (WHERE i >= greatest(0, n - 12) AND i < greatest(0, n - 6)) AS prev6,
           avg(attack_volume) AS overall
    FROM x
)
, ewma AS (
    SELECT max(n) AS n,
           sum(CASE WHEN i = 0 THEN pow(1 - 2.0 / (least(12, greatest(3, n)) + 1), n - 1 - i)
                    ELSE 2.0 / (least(12, greatest(3, n)) + 1) * pow(1 - 2.0 / (least(12, greatest(3, n)) + 1), n - 1 - i)
               END * attack_volume) AS ewma
    FROM x
)
, err AS (
    SELECT greatest(1, coalesce(stddev_samp(attack_volume), 0), sqrt(greatest(avg(attack_volume), 1))) AS error
    FROM x WHERE i >= n - least(24, n)
)
, prof AS (
    SELECT hour(hour) AS hod, avg(attack_volume) AS mean_volume FROM x GROUP BY 1
), last AS (
    SELECT greatest(max(date_trunc('hour', (timestamp AT TIME ZONE 'UTC'))), date_trunc('hour', TIMESTAMP '2026-10-20 23:30:00')) AS last FROM auth_attempts
), t AS (
    SELECT CAST(h AS INTEGER) AS horizon_hours, last + h * INTERVAL 1 HOUR AS hour_target FROM last, range(1, 25) r(h)
), calc AS (
    SELECT t.horizon_hours, t.hour_target, l.n, l.recent,
           greatest(0, round_even(0.40 * l.recent + 0.25 * e.ewma + 0.25 * coalesce(p.mean_volume, l.recent)
                                  + 0.10 * l.overall
                                  + (l.recent - CASE WHEN l.n <= 6 THEN l.recent ELSE l.prev6 END) / sqrt(t.horizon_hours), 0)) AS v,
           r.error
    FROM t CROSS JOIN levels l CROSS JOIN ewma e CROSS JOIN err r
    LEFT JOIN prof p ON p.hod = hour(t.hour_target)
)
SELECT horizon_hours, hour_target,
       CAST(CASE WHEN n IS NULL THEN 0 ELSE v END AS INTEGER) AS predicted_volume,
       CAST(CASE WHEN n IS NULL THEN 0 ELSE greatest(0, v - greatest(1, round_even(error * (1 + 0.12 * sqrt(horizon_hours)), 0))) END AS INTEGER) AS confidence_lower,
       CAST(CASE WHEN n IS NULL THEN 1 ELSE v + greatest(1, round_even(error * (1 + 0.12 * sqrt(horizon_hours)), 0)) END AS INTEGER) AS confidence_upper,
       CASE WHEN n IS NULL THEN 'Low'
            WHEN v >= 50 OR (recent > 0 AND v >= 2 * recent AND v >= 20) THEN 'High'
            WHEN v >= 20 OR (recent > 0 AND v >= 1.5 * recent AND v >= 5) THEN 'Medium'
            ELSE 'Low' END AS risk_level
FROM calc
