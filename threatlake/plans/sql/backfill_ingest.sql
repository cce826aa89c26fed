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
, ranked AS (
    SELECT session, src_ip, ts,
           row_number() OVER (PARTITION BY session ORDER BY ts, sensor, is_active, base_name, line_no) AS first_rank
    FROM valid WHERE route <> 'other'
), closes AS (
    SELECT session, ts AS end_time, CASE WHEN has_duration THEN try_cast(round(try_cast(duration AS DECIMAL(38,18)), 0) AS INTEGER) ELSE 0 END AS duration_seconds,
           row_number() OVER (PARTITION BY session ORDER BY ts DESC, sensor DESC, is_active DESC,
                              base_name DESC, line_no DESC) AS last_rank
    FROM valid WHERE route = 'close'
), built AS (
    SELECT r.session AS session_id, r.src_ip, r.ts AS start_time, c.end_time, c.duration_seconds
    FROM ranked r LEFT JOIN closes c ON c.session = r.session AND c.last_rank = 1
    WHERE r.first_rank = 1
)
SELECT * FROM built
