WITH RECURSIVE parts AS (
    SELECT session_id, string_split(input, '://') AS p FROM commands
), named AS (
    SELECT session_id, unnest(list_transform(range(2, len(p) + 1), lambda i:
        CASE WHEN regexp_matches(p[i - 1], '[hH][tT][tT][pP][sS]?$')
             THEN lower(regexp_extract(p[i], '^[A-Za-z0-9.-]+')) END)) AS host
    FROM parts
), uses AS (
    SELECT DISTINCT src_ip, host FROM named JOIN sessions USING (session_id) WHERE host <> '' AND src_ip IS NOT NULL
), links AS (
    SELECT DISTINCT u.src_ip AS a, v.least AS b
    FROM uses u JOIN (SELECT host, min(src_ip) AS least FROM uses GROUP BY host) v USING (host)
), both_ways AS (
    SELECT a, b FROM links UNION SELECT b, a FROM links
), reach AS (
    SELECT a AS src_ip, a AS other FROM links
    UNION
    SELECT r.src_ip, w.b FROM reach r JOIN both_ways w ON w.a = r.other
), campaigns AS (
    SELECT src_ip, min(other) AS campaign FROM reach GROUP BY src_ip
), sizes AS (
    SELECT campaign, count(DISTINCT src_ip) AS campaign_addresses, count(DISTINCT host) AS campaign_hosts
    FROM campaigns JOIN uses USING (src_ip) GROUP BY campaign
)
SELECT src_ip, campaign, count(*) AS hosts_used, any_value(campaign_addresses) AS campaign_addresses,
       any_value(campaign_hosts) AS campaign_hosts
FROM uses JOIN campaigns USING (src_ip) JOIN sizes USING (campaign) GROUP BY src_ip, campaign
