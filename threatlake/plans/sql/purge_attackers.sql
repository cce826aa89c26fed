WITH purged AS (
    SELECT DISTINCT src_ip FROM attackers
    WHERE regexp_full_match(src_ip, '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])){3}')
      AND (starts_with(src_ip, '10.') OR starts_with(src_ip, '192.168.'))
), removed_sessions AS (
    SELECT DISTINCT s.session_id FROM sessions s WHERE EXISTS (SELECT 1 FROM purged p WHERE p.src_ip = s.src_ip)
)
SELECT 'attackers' AS table_name, (SELECT count(*) FROM attackers) AS rows_before,
       (SELECT count(*) FROM attackers a WHERE NOT EXISTS (SELECT 1 FROM purged p WHERE p.src_ip = a.src_ip)) AS rows_after
UNION ALL
SELECT 'sessions', (SELECT count(*) FROM sessions),
       (SELECT count(*) FROM sessions s WHERE NOT EXISTS (SELECT 1 FROM purged p WHERE p.src_ip = s.src_ip))
UNION ALL
SELECT 'auth_attempts', (SELECT count(*) FROM auth_attempts),
       (SELECT count(*) FROM auth_attempts t WHERE NOT EXISTS (SELECT 1 FROM removed_sessions r WHERE r.session_id = t.session_id))
UNION ALL
SELECT 'commands', (SELECT count(*) FROM commands),
       (SELECT count(*) FROM commands t WHERE NOT EXISTS (SELECT 1 FROM removed_sessions r WHERE r.session_id = t.session_id))
UNION ALL
SELECT 'attacker_geolocation', (SELECT count(*) FROM attacker_geolocation),
       (SELECT count(*) FROM attacker_geolocation g WHERE NOT EXISTS (SELECT 1 FROM purged p WHERE p.src_ip = g.src_ip))
