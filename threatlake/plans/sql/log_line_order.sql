SELECT file_name, line_no,
       regexp_extract(file_name, '^(.*)/[^/]*$', 1) AS sensor,
       regexp_extract(file_name, '[^/]*$', 0) AS base_name,
       row_number() OVER (ORDER BY regexp_extract(file_name, '^(.*)/[^/]*$', 1),
                          regexp_extract(file_name, '[^/]*$', 0) = 'cowrie.json',
                          regexp_extract(file_name, '[^/]*$', 0), line_no) AS seq
FROM honeypot_lines
