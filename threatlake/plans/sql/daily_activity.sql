WITH opened AS (
    SELECT CAST((start_time AT TIME ZONE 'UTC') AS DATE) AS day, count(*) AS sessions,
           count(DISTINCT src_ip) AS attacker_ips
    FROM sessions
    WHERE start_time BETWEEN TIMESTAMPTZ '2026-10-14 00:00:00+00' AND TIMESTAMPTZ '2026-10-21 00:00:00+00'
    GROUP BY 1
), logins AS (
    SELECT CAST((timestamp AT TIME ZONE 'UTC') AS DATE) AS day, count(*) AS login_attempts,
           count(*) FILTER (WHERE is_success) AS successful_logins
    FROM auth_attempts
    WHERE timestamp BETWEEN TIMESTAMPTZ '2026-10-14 00:00:00+00' AND TIMESTAMPTZ '2026-10-21 00:00:00+00'
    GROUP BY 1
), typed AS (
    SELECT CAST((timestamp AT TIME ZONE 'UTC') AS DATE) AS day, count(*) AS commands
    FROM commands
    WHERE timestamp BETWEEN TIMESTAMPTZ '2026-10-14 00:00:00+00' AND TIMESTAMPTZ '2026-10-21 00:00:00+00'
    GROUP BY 1
)
SELECT coalesce(o.day, l.day, t.day) AS day,
       coalesce(o.sessions, 0) AS sessions, coalesce(o.attacker_ips, 0) AS attacker_ips,
       coalesce(l.login_attempts, 0) AS login_attempts,
       coalesce(l.successful_logins, 0) AS successful_logins,
       coalesce(t.commands, 0) AS commands
FROM opened o FULL JOIN logins l ON l.day = o.day
FULL JOIN typed t ON t.day = coalesce(o.day, l.day)
ORDER BY day
