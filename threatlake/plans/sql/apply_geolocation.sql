WITH norm AS (
    SELECT query AS src_ip,
           CASE WHEN coalesce(nullif(country, ''), 'Unknown') = 'The Netherlands' THEN 'Netherlands'
                ELSE coalesce(nullif(country, ''), 'Unknown') END AS country,
           coalesce(countryCode, '') AS country_code, coalesce(nullif(city, ''), 'Unknown') AS city,
           CAST(lat AS DECIMAL(10,6)) AS latitude, CAST(lon AS DECIMAL(10,6)) AS longitude,
           coalesce(nullif(isp, ''), 'Unknown') AS isp, coalesce(nullif(org, ''), 'Unknown') AS organization,
           coalesce(nullif("as", ''), 'Unknown') AS asn
    FROM (SELECT DISTINCT * FROM geo_lookups) WHERE status = 'success'
)
SELECT t.src_ip,
       CASE WHEN n.src_ip IS NOT NULL THEN n.country ELSE t.country END AS country,
       CASE WHEN n.src_ip IS NOT NULL THEN n.isp ELSE t.isp END AS isp,
       t.cluster_group, t.risk_score, (t.first_seen AT TIME ZONE 'UTC') AS first_seen, (t.last_seen AT TIME ZONE 'UTC') AS last_seen
FROM attackers t LEFT JOIN (
    SELECT * FROM (SELECT *, row_number() OVER (
        PARTITION BY src_ip ORDER BY country NULLS FIRST, country_code NULLS FIRST, city NULLS FIRST,
        latitude NULLS FIRST, longitude NULLS FIRST, isp NULLS FIRST, organization NULLS FIRST,
        asn NULLS FIRST) AS rk FROM norm) WHERE rk = 1
) n ON n.src_ip = t.src_ip
