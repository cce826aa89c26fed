SELECT username, count(*) AS attempts FROM auth_attempts
GROUP BY 1 ORDER BY attempts DESC, username LIMIT 10
