SELECT cluster_group, count(*) AS attacker_count, avg(CAST(risk_score AS DOUBLE)) AS avg_risk
FROM attackers WHERE cluster_group IS NOT NULL GROUP BY 1 ORDER BY 1
