SELECT coalesce(t.country, 'Unknown') AS country, count(DISTINCT t.src_ip) AS attacker_ips,
       count(*) AS attack_sessions, CAST(round(avg(t.risk_score), 2) AS DECIMAL(9,2)) AS avg_risk
FROM sessions s JOIN attackers t ON t.src_ip = s.src_ip
WHERE s.start_time BETWEEN TIMESTAMPTZ '2026-10-14 00:00:00+00' AND TIMESTAMPTZ '2026-10-21 00:00:00+00'
GROUP BY 1 ORDER BY attack_sessions DESC, attacker_ips DESC, country LIMIT 10
