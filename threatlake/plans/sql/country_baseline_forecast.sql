WITH logins AS (
    SELECT CASE WHEN t.country IS NULL OR t.country = '' THEN 'Unknown' ELSE t.country END AS country, a.timestamp
    FROM auth_attempts a JOIN sessions s ON s.session_id = a.session_id JOIN attackers t ON t.src_ip = s.src_ip
), hourly AS (
    SELECT country, date_trunc('hour', (timestamp AT TIME ZONE 'UTC')) AS hour, count(*) AS attack_volume
    FROM logins GROUP BY 1, 2
), bounds AS (
    SELECT country, min(hour) AS lo,
           greatest(max(hour), date_trunc('hour', TIMESTAMP '2026-10-20 23:30:00')) AS hi
    FROM hourly GROUP BY country
), grid AS (
    SELECT country, lo, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour FROM bounds
), cnt AS (
    SELECT country, count(*) AS n FROM grid GROUP BY country
), x AS (
    SELECT g.country, g.hour, CAST(coalesce(h.attack_volume, 0) AS BIGINT) AS attack_volume,
           CAST(date_diff('hour', g.lo, g.hour) AS BIGINT) AS i, c.n
    FROM grid g JOIN cnt c ON c.country = g.country
    LEFT JOIN hourly h ON h.country = g.country AND h.hour = g.hour
), levels AS (
    SELECT country, max(n) AS n,
           avg(attack_volume) FILTER (WHERE i >= n - least(6, n)) AS recent,
           avg(attack_volume) FILTER (WHERE i >= greatest(0, n - 12) AND i < greatest(0, n - 6)) AS prev6,
           avg(attack_volume) AS overall
    FROM x GROUP BY country
), ewma AS (
    SELECT country,
           sum(CASE WHEN i = 0 THEN pow(1 - 2.0 / (least(12, greatest(3, n)) + 1), n - 1 - i)
                    ELSE 2.0 / (least(12, greatest(3, n)) + 1) * pow(1 - 2.0 / (least(12, greatest(3, n)) + 1), n - 1 - i)
               END * attack_volume) AS ewma
    FROM x GROUP BY country
), err AS (
    SELECT country, greatest(1, coalesce(stddev_samp(attack_volume), 0), sqrt(greatest(avg(attack_volume), 1))) AS error
    FROM x WHERE i >= n - least(24, n) GROUP BY country
), prof AS (
    SELECT country, hour(hour) AS hod, avg(attack_volume) AS mean_volume FROM x GROUP BY 1, 2
), last AS (
    SELECT country, greatest(max(hour), date_trunc('hour', TIMESTAMP '2026-10-20 23:30:00')) AS last
    FROM hourly GROUP BY country
), t AS (
    SELECT country, CAST(h AS INTEGER) AS horizon_hours, last + h * INTERVAL 1 HOUR AS hour_target
    FROM last, range(1, 25) r(h)
), calc AS (
    SELECT t.country, t.horizon_hours, t.hour_target, l.recent,
           greatest(0, round_even(0.40 * l.recent + 0.25 * e.ewma + 0.25 * coalesce(p.mean_volume, l.recent)
                                  + 0.10 * l.overall
                                  + (l.recent - CASE WHEN l.n <= 6 THEN l.recent ELSE l.prev6 END) / sqrt(t.horizon_hours), 0)) AS v,
           r.error
    FROM t JOIN levels l ON l.country = t.country JOIN ewma e ON e.country = t.country
    JOIN err r ON r.country = t.country
    LEFT JOIN prof p ON p.country = t.country AND p.hod = hour(t.hour_target)
)
SELECT country, horizon_hours, hour_target,
       CAST(v AS INTEGER) AS predicted_volume,
       CAST(greatest(0, v - greatest(1, round_even(error * (1 + 0.12 * sqrt(horizon_hours)), 0))) AS INTEGER) AS confidence_lower,
       CAST(v + greatest(1, round_even(error * (1 + 0.12 * sqrt(horizon_hours)), 0)) AS INTEGER) AS confidence_upper,
       CASE WHEN v >= 50 OR (recent > 0 AND v >= 2 * recent AND v >= 20) THEN 'High'
            WHEN v >= 20 OR (recent > 0 AND v >= 1.5 * recent AND v >= 5) THEN 'Medium'
            ELSE 'Low' END AS risk_level
FROM calc
