WITH ids AS (
    SELECT row_number() OVER (ORDER BY first_seen, src_ip) AS ip_id, * FROM attackers
)
SELECT ip_id, src_ip AS ip_address, (first_seen AT TIME ZONE 'UTC') AS first_seen, (last_seen AT TIME ZONE 'UTC') AS last_seen,
       country, cluster_group, risk_score
FROM ids ORDER BY risk_score DESC, ip_address LIMIT 50 OFFSET 0
