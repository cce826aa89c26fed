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
, seen AS (SELECT src_ip, min(ts) AS first_seen, max(ts) AS last_seen FROM valid GROUP BY src_ip)
SELECT a.src_ip, a.country, a.isp, a.cluster_group, a.risk_score,
       least((a.first_seen AT TIME ZONE 'UTC'), s.first_seen) AS first_seen,
       greatest((a.last_seen AT TIME ZONE 'UTC'), s.last_seen) AS last_seen
FROM attackers a LEFT JOIN seen s ON s.src_ip = a.src_ip
UNION ALL
SELECT s.src_ip, 'Unknown', CAST(NULL AS VARCHAR), -1, CAST(0.00 AS DECIMAL(5,2)), s.first_seen, s.last_seen
FROM seen s WHERE NOT EXISTS (SELECT 1 FROM attackers a WHERE a.src_ip = s.src_ip)
