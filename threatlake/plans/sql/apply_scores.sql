WITH risk AS (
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
, mm AS (
    SELECT src_ip, total_sessions, total_commands, success_rate,
           CASE WHEN max(ln(1 + total_sessions)) OVER () > min(ln(1 + total_sessions)) OVER ()
                THEN (ln(1 + total_sessions) - min(ln(1 + total_sessions)) OVER ())
                     / (max(ln(1 + total_sessions)) OVER () - min(ln(1 + total_sessions)) OVER ()) ELSE 0.0 END AS sessions_scaled,
           CASE WHEN max(ln(1 + total_commands)) OVER () > min(ln(1 + total_commands)) OVER ()
                THEN (ln(1 + total_commands) - min(ln(1 + total_commands)) OVER ())
                     / (max(ln(1 + total_commands)) OVER () - min(ln(1 + total_commands)) OVER ()) ELSE 0.0 END AS commands_scaled
    FROM feats
)
SELECT src_ip,
       round_even(100 * (0.4 * sessions_scaled + 0.3 * commands_scaled + 0.3 * least(greatest(success_rate, 0), 1)), 2) AS risk_score
FROM mm
), assigned AS (
WITH points AS (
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
), centroids AS (
    SELECT a.cluster_group AS cluster, avg(p.total_sessions) AS total_sessions, avg(p.success_rate) AS success_rate, avg(p.total_duration) AS total_duration, avg(p.total_commands) AS total_commands, avg(p.attack_frequency) AS attack_frequency, avg(p.night_activity_ratio) AS night_activity_ratio
    FROM points p JOIN attackers a ON a.src_ip = p.src_ip
    WHERE a.cluster_group >= 0 GROUP BY a.cluster_group
), scored AS (
    SELECT p.src_ip, c.cluster, sqrt((p.total_sessions - c.total_sessions) * (p.total_sessions - c.total_sessions) + (p.success_rate - c.success_rate) * (p.success_rate - c.success_rate) + (p.total_duration - c.total_duration) * (p.total_duration - c.total_duration) + (p.total_commands - c.total_commands) * (p.total_commands - c.total_commands) + (p.attack_frequency - c.attack_frequency) * (p.attack_frequency - c.attack_frequency) + (p.night_activity_ratio - c.night_activity_ratio) * (p.night_activity_ratio - c.night_activity_ratio)) AS distance,
           row_number() OVER (PARTITION BY p.src_ip ORDER BY sqrt((p.total_sessions - c.total_sessions) * (p.total_sessions - c.total_sessions) + (p.success_rate - c.success_rate) * (p.success_rate - c.success_rate) + (p.total_duration - c.total_duration) * (p.total_duration - c.total_duration) + (p.total_commands - c.total_commands) * (p.total_commands - c.total_commands) + (p.attack_frequency - c.attack_frequency) * (p.attack_frequency - c.attack_frequency) + (p.night_activity_ratio - c.night_activity_ratio) * (p.night_activity_ratio - c.night_activity_ratio)), c.cluster) AS rk
    FROM points p CROSS JOIN centroids c
)
SELECT src_ip, CAST(cluster AS INTEGER) AS cluster, distance FROM scored WHERE rk = 1
), scores AS (
    SELECT r.src_ip, CAST(r.risk_score AS DECIMAL(5,2)) AS risk_score, c.cluster
    FROM risk r JOIN assigned c ON c.src_ip = r.src_ip
)
SELECT a.src_ip, a.country, a.isp,
       CASE WHEN s.src_ip IS NOT NULL THEN s.cluster ELSE a.cluster_group END AS cluster_group,
       CASE WHEN s.src_ip IS NOT NULL THEN s.risk_score ELSE a.risk_score END AS risk_score,
       (a.first_seen AT TIME ZONE 'UTC') AS first_seen, (a.last_seen AT TIME ZONE 'UTC') AS last_seen
FROM attackers a LEFT JOIN scores s ON s.src_ip = a.src_ip
