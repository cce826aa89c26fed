WITH scripts AS (
    SELECT session_id, regexp_replace(string_agg(input, chr(10) ORDER BY timestamp, cmd_id), '[0-9]+', '0', 'g') AS script
    FROM commands GROUP BY session_id
)
SELECT script, count(*) AS sessions, count(DISTINCT src_ip) AS addresses,
       min(start_time AT TIME ZONE 'UTC') AS first_seen, max(start_time AT TIME ZONE 'UTC') AS last_seen
FROM scripts JOIN sessions USING (session_id) GROUP BY script
