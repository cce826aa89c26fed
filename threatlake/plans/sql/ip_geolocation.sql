SELECT t.country, CAST(NULL AS DECIMAL(10,6)) AS latitude, CAST(NULL AS DECIMAL(10,6)) AS longitude,
       count(*) AS attack_count, t.src_ip AS ip
FROM sessions s JOIN attackers t ON t.src_ip = s.src_ip GROUP BY t.src_ip, t.country
