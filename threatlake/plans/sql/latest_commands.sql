SELECT (c.timestamp AT TIME ZONE 'UTC') AS timestamp, s.src_ip, coalesce(t.country, 'Unknown') AS country,
       c.input AS command
FROM commands c JOIN sessions s ON s.session_id = c.session_id JOIN attackers t ON t.src_ip = s.src_ip
WHERE c.timestamp BETWEEN TIMESTAMPTZ '2026-10-14 00:00:00+00' AND TIMESTAMPTZ '2026-10-21 00:00:00+00'
ORDER BY c.timestamp DESC, s.src_ip, command LIMIT 30
