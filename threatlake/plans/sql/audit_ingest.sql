WITH decoded AS (
    SELECT file_name, line_no, line,
           coalesce(CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END, false) AS is_object
    FROM honeypot_lines
), events AS (
    SELECT file_name, line_no, line,
           CASE WHEN is_object THEN json_extract_string(line, '$.eventid') END AS eventid,
           CASE WHEN is_object THEN json_extract_string(line, '$.session') END AS session,
           CASE WHEN is_object THEN json_extract_string(line, '$.src_ip') END AS src_ip,
           CASE WHEN is_object THEN json_extract_string(line, '$.timestamp') END AS raw_ts,
           CASE WHEN is_object THEN json_extract_string(line, '$.username') END AS username,
           CASE WHEN is_object THEN json_extract_string(line, '$.password') END AS password,
           CASE WHEN is_object THEN json_extract_string(line, '$.input') END AS input,
           CASE WHEN is_object THEN json_extract_string(line, '$.duration') END AS duration,
           CASE WHEN is_object THEN json_exists(line, '$.duration') END AS has_duration,
           try_strptime(replace(split_part(CASE WHEN is_object THEN json_extract_string(line, '$.timestamp') END, '.', 1), 'Z', ''),
                        '%Y-%m-%dT%H:%M:%S') AS ts
    FROM decoded WHERE is_object
), valid AS (
    SELECT *,
           regexp_extract(file_name, '^(.*)/[^/]*$', 1) AS sensor,
           regexp_extract(file_name, '[^/]*$', 0) AS base_name,
           regexp_extract(file_name, '[^/]*$', 0) = 'cowrie.json' AS is_active,
           CASE WHEN eventid = 'cowrie.session.connect' THEN 'connect'
                WHEN eventid IN ('cowrie.login.failed', 'cowrie.login.success') THEN 'login'
                WHEN eventid = 'cowrie.command.input' THEN 'command'
                WHEN eventid = 'cowrie.session.closed' THEN 'close'
                ELSE 'other' END AS route
    FROM events
    WHERE eventid <> '' AND session <> '' AND src_ip <> '' AND raw_ts <> '' AND ts IS NOT NULL
)
, logins AS (
    SELECT *, true AS logged FROM (
SELECT DISTINCT session AS session_id, ts AS timestamp,
       substr(coalesce(username, ''), 1, 100) AS username,
       substr(coalesce(password, ''), 1, 255) AS password,
       eventid = 'cowrie.login.success' AS is_success
FROM valid WHERE route = 'login'
    )
), stored_logins AS (
    SELECT DISTINCT session_id, (timestamp AT TIME ZONE 'UTC') AS timestamp, username, password, is_success, true AS stored
    FROM auth_attempts
), cmds AS (
    SELECT DISTINCT session AS session_id, ts AS timestamp, substr(coalesce(input, ''), 1, 255) AS prefix, true AS logged
    FROM valid WHERE route = 'command'
), stored_cmds AS (
    SELECT DISTINCT session_id, (timestamp AT TIME ZONE 'UTC') AS timestamp, substr(input, 1, 255) AS prefix, true AS stored
    FROM commands
), sides AS (
    SELECT 'login' AS kind, timestamp, logged, stored
    FROM logins FULL JOIN stored_logins USING (session_id, timestamp, username, password, is_success)
    UNION ALL
    SELECT 'command', timestamp, logged, stored
    FROM cmds FULL JOIN stored_cmds USING (session_id, timestamp, prefix)
)
SELECT kind, CAST(timestamp AS DATE) AS day, count(*) FILTER (logged AND stored) AS in_both,
       count(*) FILTER (logged AND stored IS NULL) AS only_in_files,
       count(*) FILTER (stored AND logged IS NULL) AS only_in_store
FROM sides GROUP BY ALL
