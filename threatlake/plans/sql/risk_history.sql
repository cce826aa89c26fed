WITH days AS (
    SELECT CAST(unnest(generate_series(min(start_time AT TIME ZONE 'UTC')::DATE, max(start_time AT TIME ZONE 'UTC')::DATE,
                                       INTERVAL 1 DAY)) AS DATE) AS day FROM sessions
), a AS (
    SELECT d.day, session_id, count(*) AS a, count(*) FILTER (WHERE is_success) AS s
    FROM days d JOIN auth_attempts ON (timestamp AT TIME ZONE 'UTC') < d.day + INTERVAL 1 DAY GROUP BY ALL
), c AS (
    SELECT d.day, session_id, count(*) AS c
    FROM days d JOIN commands ON (timestamp AT TIME ZONE 'UTC') < d.day + INTERVAL 1 DAY GROUP BY ALL
), parts AS (
    SELECT d.day, x.src_ip, coalesce(a, 0) AS a, coalesce(s, 0) AS s, coalesce(c, 0) AS c
    FROM days d JOIN sessions x ON (x.start_time AT TIME ZONE 'UTC') < d.day + INTERVAL 1 DAY
    JOIN attackers t ON t.src_ip = x.src_ip
    LEFT JOIN a ON a.day = d.day AND a.session_id = x.session_id
    LEFT JOIN c ON c.day = d.day AND c.session_id = x.session_id
), feats AS (
    SELECT day, src_ip, ln(1 + count(*)) AS sessions, ln(1 + sum(c * greatest(a, 1))) AS commands,
           coalesce(sum(s * greatest(c, 1)) / nullif(sum(a * greatest(c, 1)), 0), 0) AS rate
    FROM parts GROUP BY day, src_ip
), bounds AS (
    SELECT day, min(sessions) AS ls, max(sessions) AS hs, min(commands) AS lc, max(commands) AS hc FROM feats GROUP BY day
), scores AS (
    SELECT day, src_ip, CAST(round_even(100 * (0.4 * CASE WHEN hs > ls THEN (sessions - ls) / (hs - ls) ELSE 0 END
        + 0.3 * CASE WHEN hc > lc THEN (commands - lc) / (hc - lc) ELSE 0 END + 0.3 * rate), 2) AS DECIMAL(5,2)) AS risk_score
    FROM feats JOIN bounds USING (day)
)
SELECT day, src_ip, risk_score,
       CAST(risk_score - lag(risk_score) OVER (PARTITION BY src_ip ORDER BY day) AS DECIMAL(5,2)) AS change
FROM scores
