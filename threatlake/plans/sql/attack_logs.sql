SELECT (a.timestamp AT TIME ZONE 'UTC') AS timestamp, s.src_ip, a.username, a.password
FROM auth_attempts a JOIN sessions s ON a.session_id = s.session_id
JOIN attackers t ON t.src_ip = s.src_ip
