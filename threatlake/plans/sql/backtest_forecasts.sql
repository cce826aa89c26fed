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
), x AS MATERIALIZED (
    SELECT g.country, g.hour, CAST(coalesce(h.attack_volume, 0) AS BIGINT) AS attack_volume,
           CAST(date_diff('hour', g.lo, g.hour) AS BIGINT) AS i, c.n
    FROM grid g JOIN cnt c ON c.country = g.country
    LEFT JOIN hourly h ON h.country = g.country AND h.hour = g.hour
), origins AS MATERIALIZED (
    SELECT o.country, o.i, avg(p.attack_volume) FILTER (WHERE p.i > o.i - 6) AS recent,
           avg(p.attack_volume) FILTER (WHERE p.i BETWEEN o.i - 11 AND o.i - 6) AS previous,
           avg(p.attack_volume) AS overall,
           sum(p.attack_volume * pow(11.0 / 13, o.i - p.i) * CASE WHEN p.i = 0 THEN 1 ELSE 2.0 / 13 END) AS ewma,
           greatest(1, stddev_samp(p.attack_volume) FILTER (WHERE p.i > o.i - 24),
                    sqrt(greatest(avg(p.attack_volume) FILTER (WHERE p.i > o.i - 24), 1))) AS error
    FROM x o JOIN x p ON p.country = o.country AND p.i <= o.i
    WHERE o.i BETWEEN 23 AND o.n - 2 GROUP BY o.country, o.i
), seasonal AS MATERIALIZED (
    SELECT o.country, o.i, hour(p.hour) AS hod, avg(p.attack_volume) AS mean_volume
    FROM x o JOIN x p ON p.country = o.country AND p.i <= o.i WHERE o.i BETWEEN 23 AND o.n - 2 GROUP BY ALL
), points AS MATERIALIZED (
    SELECT o.*, h, t.attack_volume AS actual, hour(t.hour) AS hod, y.attack_volume AS day_before
    FROM (SELECT *, i + h AS ti, i + h - 24 AS yi FROM origins, range(1, 25) r(h)) o
    JOIN x t ON t.country = o.country AND t.i = ti
    JOIN x y ON y.country = o.country AND y.i = yi
), made AS (
    SELECT country, CAST(h AS INTEGER) AS horizon_hours, actual, day_before,
           greatest(0, round_even(0.40 * recent + 0.25 * ewma + 0.25 * mean_volume + 0.10 * overall
                                  + (recent - previous) / sqrt(h), 0)) AS v,
           greatest(1, round_even(error * (1 + 0.12 * sqrt(h)), 0)) AS spread
    FROM points JOIN seasonal USING (country, i, hod)
)
SELECT country, horizon_hours, count(*) AS forecasts, avg(abs(v - actual)) AS mean_abs_error, avg(v - actual) AS bias,
       avg(CASE WHEN actual BETWEEN greatest(0, v - spread) AND v + spread THEN 1 ELSE 0 END) AS within_bounds,
       avg(abs(day_before - actual)) AS day_before_error
FROM made GROUP BY country, horizon_hours
