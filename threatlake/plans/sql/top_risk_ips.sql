SELECT t.src_ip, t.risk_score AS ml_risk_score, count(*) AS attack_count, t.cluster_group,
       coalesce(t.country, 'Unknown') AS country
FROM sessions s JOIN attackers t ON t.src_ip = s.src_ip
WHERE s.start_time BETWEEN TIMESTAMPTZ '2026-10-14 00:00:00+00' AND TIMESTAMPTZ '2026-10-21 00:00:00+00'
GROUP BY t.src_ip, t.risk_score, t.cluster_group, t.country
ORDER BY ml_risk_score DESC, attack_count DESC, t.src_ip LIMIT 10
