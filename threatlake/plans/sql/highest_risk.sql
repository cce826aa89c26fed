SELECT src_ip, risk_score, country, cluster_group FROM attackers
ORDER BY risk_score DESC, src_ip LIMIT 10
