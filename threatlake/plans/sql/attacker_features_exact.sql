WITH act AS (
    SELECT s.session_id, s.src_ip, s.start_time, s.duration_seconds,
           (SELECT count(*) FROM auth_attempts a WHERE a.session_id = s.session_id) AS logins,
           (SELECT count(*) FROM auth_attempts a WHERE a.session_id = s.session_id AND a.is_success) AS successes,
           (SELECT count(*) FROM commands c WHERE c.session_id = s.session_id) AS commands
    FROM sessions s WHERE s.src_ip IN (SELECT src_ip FROM attackers)
)
SELECT src_ip, count(*) AS total_sessions,
       CASE WHEN sum(logins) > 0 THEN sum(successes) / sum(logins) ELSE 0.0 END AS success_rate,
       CAST(sum(coalesce(duration_seconds, 0)) AS BIGINT) AS total_duration,
       CAST(sum(commands) AS BIGINT) AS total_commands,
       CAST(round(CAST(count(*) AS DECIMAL(38,10)) / (floor((epoch(max(st)) - epoch(min(st))) / 3600) + 1), 4) AS DOUBLE) AS attack_frequency,
       sum(CASE WHEN hour(st) BETWEEN 0 AND 6 THEN 1 ELSE 0 END) / count(*) AS night_activity_ratio
FROM (SELECT *, (start_time AT TIME ZONE 'UTC') AS st FROM act) GROUP BY src_ip
