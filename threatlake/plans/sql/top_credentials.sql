SELECT a.username, a.password, count(*) AS attempts,
       count(*) FILTER (WHERE a.is_success) AS successes,
       count(DISTINCT s.src_ip) AS attacker_ips
FROM auth_attempts a LEFT JOIN sessions s ON s.session_id = a.session_id
WHERE a.timestamp BETWEEN TIMESTAMPTZ '2026-10-14 00:00:00+00' AND TIMESTAMPTZ '2026-10-21 00:00:00+00'
GROUP BY 1, 2 ORDER BY attempts DESC, a.username, a.password LIMIT 10
