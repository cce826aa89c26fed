SELECT cluster_group, count(*) AS attacker_count,
       count(*) / sum(count(*)) OVER () AS share
FROM attackers WHERE cluster_group IS NOT NULL GROUP BY 1
