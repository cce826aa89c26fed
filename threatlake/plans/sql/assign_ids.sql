SELECT row_number() OVER (ORDER BY first_seen, src_ip) AS ip_id, src_ip,
       (first_seen AT TIME ZONE 'UTC') AS first_seen
FROM attackers
