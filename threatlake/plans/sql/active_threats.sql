WITH pairs AS (
    SELECT t.src_ip, t.country, t.risk_score, t.cluster_group, s.start_time, c.timestamp AS cmd_time
    FROM attackers t JOIN sessions s ON s.src_ip = t.src_ip
    LEFT JOIN commands c ON c.session_id = s.session_id
    WHERE s.start_time >= TIMESTAMPTZ '2026-10-21 00:00:00+00' - INTERVAL 60 MINUTE OR c.timestamp >= TIMESTAMPTZ '2026-10-21 00:00:00+00' - INTERVAL 60 MINUTE
)
SELECT src_ip AS ip_address, country, risk_score, cluster_group,
       (max(start_time) AT TIME ZONE 'UTC') AS last_session_time, (max(cmd_time) AT TIME ZONE 'UTC') AS last_command_time
FROM pairs GROUP BY src_ip, country, risk_score, cluster_group
ORDER BY risk_score DESC, ip_address
