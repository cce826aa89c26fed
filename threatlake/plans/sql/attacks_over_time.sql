SELECT to_timestamp(floor(epoch(start_time) / 300) * 300) AT TIME ZONE 'UTC' AS time,
       count(*) AS attacks
FROM sessions WHERE start_time BETWEEN TIMESTAMPTZ '2026-10-14 00:00:00+00' AND TIMESTAMPTZ '2026-10-21 00:00:00+00'
GROUP BY 1 ORDER BY 1
