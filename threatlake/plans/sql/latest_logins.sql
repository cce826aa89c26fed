SELECT (a.timestamp AT TIME ZONE 'UTC') AS timestamp, s.src_ip, coalesce(t.country, 'Unknown') AS country,
       a.username, a.password, CASE WHEN a.is_success THEN 'success' ELSE 'failed' END AS result
FROM auth_attempts a JOIN sessions s ON s.session_id = a.session_id JOIN attackers t ON t.src_ip = s.src_ip
WHERE a.timestamp BETWEEN TIMESTAMPTZ '2026-10-14 00:00:00+00' AND TIMESTAMPTZ '2026-10-21 00:00:00+00'
ORDER BY a.timestamp DESC, s.src_ip, a.username, a.password, result LIMIT 20
