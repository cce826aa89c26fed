WITH rows AS (
    SELECT t.src_ip, s.session_id, (s.start_time AT TIME ZONE 'UTC') AS st, s.duration_seconds, a.attempt_id, a.is_success, c.cmd_id
    FROM attackers t JOIN sessions s ON s.src_ip = t.src_ip
    LEFT JOIN auth_attempts a ON a.session_id = s.session_id
    LEFT JOIN commands c ON c.session_id = s.session_id
), feats AS (
    SELECT src_ip, count(DISTINCT session_id) AS total_sessions,
           coalesce(sum(CASE WHEN is_success THEN 1 ELSE 0 END) / nullif(count(attempt_id), 0), 0.0) AS success_rate,
           CAST(coalesce(sum(duration_seconds), 0) AS BIGINT) AS total_duration,
           CAST(count(cmd_id) AS BIGINT) AS total_commands,
           CAST(round(CAST(count(DISTINCT session_id) AS DECIMAL(38,10)) /
                 (floor((epoch(max(st)) - epoch(min(st))) / 3600) + 1), 4) AS DOUBLE) AS attack_frequency,
           sum(CASE WHEN hour(st) BETWEEN 0 AND 6 THEN 1 ELSE 0 END) / count(*) AS night_activity_ratio
    FROM rows GROUP BY src_ip
)
SELECT * FROM feats
