WITH per_ip AS (
    SELECT src_ip, count(*) AS n FROM sessions WHERE start_time BETWEEN TIMESTAMPTZ '2026-10-14 00:00:00+00' AND TIMESTAMPTZ '2026-10-21 00:00:00+00' GROUP BY 1
), agg AS (
    SELECT t.cluster_group, count(DISTINCT t.src_ip) AS attacker_ips,
           CAST(coalesce(sum(p.n), 0) AS BIGINT) AS sessions,
           avg(t.risk_score) AS mean_risk, max(t.risk_score) AS max_risk
    FROM attackers t LEFT JOIN per_ip p ON p.src_ip = t.src_ip
    WHERE t.cluster_group IS NOT NULL GROUP BY 1
)
SELECT CASE WHEN cluster_group = -1 THEN 'New / not clustered' ELSE 'Cluster ' || cluster_group END AS cluster,
       CASE WHEN cluster_group = -1 THEN 'Unprocessed' WHEN mean_risk >= 50 THEN 'High'
            WHEN mean_risk >= 20 THEN 'Medium' WHEN mean_risk > 0 THEN 'Low' ELSE 'Unprocessed' END AS risk_level,
       attacker_ips, sessions, CAST(round(mean_risk, 2) AS DECIMAL(9,2)) AS avg_risk,
       CAST(round(max_risk, 2) AS DECIMAL(5,2)) AS max_risk
FROM agg ORDER BY avg_risk DESC, attacker_ips DESC, cluster LIMIT 10
