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
)
SELECT file_name, line_no, eventid, session, src_ip, raw_ts AS timestamp, username, password, input, duration
FROM events
