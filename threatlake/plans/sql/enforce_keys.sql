WITH known AS (
    SELECT session_id FROM sessions WHERE src_ip IN (SELECT src_ip FROM attackers)
), checked AS (
    SELECT 'sessions' AS table_name, src_ip NOT IN (SELECT src_ip FROM attackers) AS orphan, FALSE AS repeated FROM sessions
    UNION ALL
    SELECT 'attacker_geolocation', src_ip NOT IN (SELECT src_ip FROM attackers), FALSE FROM attacker_geolocation
    UNION ALL
    SELECT 'auth_attempts', session_id NOT IN (SELECT session_id FROM known),
           attempt_id > min(attempt_id) OVER (PARTITION BY session_id, timestamp, username, password, is_success)
    FROM auth_attempts
    UNION ALL
    SELECT 'commands', session_id NOT IN (SELECT session_id FROM known),
           cmd_id > min(cmd_id) OVER (PARTITION BY session_id, timestamp, substring(input, 1, 255))
    FROM commands
)
SELECT names.table_name, count(orphan) AS total_rows, count(*) FILTER (orphan) AS orphans,
       count(*) FILTER (NOT orphan AND repeated) AS repeats, count(*) FILTER (NOT orphan AND NOT repeated) AS kept_rows
FROM (VALUES ('sessions'), ('attacker_geolocation'), ('auth_attempts'), ('commands')) names(table_name)
LEFT JOIN checked USING (table_name) GROUP BY names.table_name
