WITH act AS (
    SELECT s.session_id, s.src_ip, s.start_time, s.duration_seconds,
           (SELECT count(*) FROM auth_attempts a WHERE a.session_id = s.session_id) AS logins,
           (SELECT count(*) FROM auth_attempts a WHERE a.session_id = s.session_id AND a.is_success) AS successes,
           (SELECT count(*) FROM commands c WHERE c.session_id = s.session_id) AS commands
    FROM sessions s WHERE s.src_ip IN (SELECT src_ip FROM attackers)
)
SELECT session_id, src_ip, (start_time AT TIME ZONE 'UTC') AS start_time, duration_seconds,
       CAST(logins AS BIGINT) AS logins, CAST(successes AS BIGINT) AS successes, CAST(commands AS BIGINT) AS commands
FROM act
