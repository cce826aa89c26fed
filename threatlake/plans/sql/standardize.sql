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
, caps AS (
    SELECT quantile_cont(total_sessions, 0.99) AS c1, quantile_cont(success_rate, 0.99) AS c2,
           quantile_cont(total_duration, 0.99) AS c3, quantile_cont(total_commands, 0.99) AS c4,
           quantile_cont(attack_frequency, 0.99) AS c5, quantile_cont(night_activity_ratio, 0.99) AS c6
    FROM feats
), clipped AS (
    SELECT src_ip, least(CAST(total_sessions AS DOUBLE), c1) AS total_sessions, least(success_rate, c2) AS success_rate,
           least(CAST(total_duration AS DOUBLE), c3) AS total_duration, least(CAST(total_commands AS DOUBLE), c4) AS total_commands,
           least(attack_frequency, c5) AS attack_frequency, least(night_activity_ratio, c6) AS night_activity_ratio
    FROM feats, caps
)
SELECT src_ip, ((total_sessions - avg(total_sessions) OVER ()) / coalesce(nullif(stddev_pop(total_sessions) OVER (), 0), 1)) AS total_sessions, ((success_rate - avg(success_rate) OVER ()) / coalesce(nullif(stddev_pop(success_rate) OVER (), 0), 1)) AS success_rate, ((total_duration - avg(total_duration) OVER ()) / coalesce(nullif(stddev_pop(total_duration) OVER (), 0), 1)) AS total_duration, ((total_commands - avg(total_commands) OVER ()) / coalesce(nullif(stddev_pop(total_commands) OVER (), 0), 1)) AS total_commands, ((attack_frequency - avg(attack_frequency) OVER ()) / coalesce(nullif(stddev_pop(attack_frequency) OVER (), 0), 1)) AS attack_frequency, ((night_activity_ratio - avg(night_activity_ratio) OVER ()) / coalesce(nullif(stddev_pop(night_activity_ratio) OVER (), 0), 1)) AS night_activity_ratio FROM clipped
