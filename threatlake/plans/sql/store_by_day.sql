SELECT 'sessions' AS table_name, CAST(start_time AS DATE) AS day, count(*) AS stored_rows FROM sessions GROUP BY ALL
UNION ALL
SELECT 'auth_attempts', CAST(timestamp AS DATE), count(*) FROM auth_attempts GROUP BY ALL
UNION ALL
SELECT 'commands', CAST(timestamp AS DATE), count(*) FROM commands GROUP BY ALL
