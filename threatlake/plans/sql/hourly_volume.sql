SELECT date_trunc('hour', (timestamp AT TIME ZONE 'UTC')) AS hour, count(*) AS attack_volume
FROM auth_attempts GROUP BY 1
