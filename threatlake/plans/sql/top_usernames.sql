SELECT username, count(*) AS attempts FROM auth_attempts
WHERE timestamp BETWEEN TIMESTAMPTZ '2026-10-14 00:00:00+00' AND TIMESTAMPTZ '2026-10-21 00:00:00+00'
GROUP BY 1 ORDER BY attempts DESC, username LIMIT 10
