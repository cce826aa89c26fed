WITH norm AS (
    SELECT query AS src_ip,
           CASE WHEN coalesce(nullif(country, ''), 'Unknown') = 'The Netherlands' THEN 'Netherlands'
                ELSE coalesce(nullif(country, ''), 'Unknown') END AS country,
           coalesce(countryCode, '') AS country_code, coalesce(nullif(city, ''), 'Unknown') AS city,
           CAST(lat AS DECIMAL(10,6)) AS latitude, CAST(lon AS DECIMAL(10,6)) AS longitude,
           coalesce(nullif(isp, ''), 'Unknown') AS isp, coalesce(nullif(org, ''), 'Unknown') AS organization,
           coalesce(nullif("as", ''), 'Unknown') AS asn
    FROM (SELECT *, row_number() OVER (PARTITION BY query ORDER BY fetched_at DESC) AS place
          FROM geo_lookup_runs WHERE status = 'success') WHERE place = 1
)
SELECT coalesce(st.src_ip, n.src_ip) AS src_ip,
       CASE WHEN n.has_lookup THEN n.country ELSE st.country END AS country,
       CASE WHEN n.has_lookup THEN n.country_code ELSE st.country_code END AS country_code,
       CASE WHEN n.has_lookup THEN n.city ELSE st.city END AS city,
       CASE WHEN n.has_lookup THEN n.latitude ELSE st.latitude END AS latitude,
       CASE WHEN n.has_lookup THEN n.longitude ELSE st.longitude END AS longitude,
       CASE WHEN n.has_lookup THEN n.isp ELSE st.isp END AS isp,
       CASE WHEN n.has_lookup THEN n.organization ELSE st.organization END AS organization,
       CASE WHEN n.has_lookup THEN n.asn ELSE st.asn END AS asn,
       CASE WHEN n.has_lookup AND (st.stored IS NULL OR n.country IS DISTINCT FROM st.country OR n.country_code IS DISTINCT FROM st.country_code OR n.city IS DISTINCT FROM st.city OR n.latitude IS DISTINCT FROM st.latitude OR n.longitude IS DISTINCT FROM st.longitude OR n.isp IS DISTINCT FROM st.isp OR n.organization IS DISTINCT FROM st.organization OR n.asn IS DISTINCT FROM st.asn)
            THEN TIMESTAMP '2026-10-28 00:00:00' ELSE (st.updated_at AT TIME ZONE 'UTC') END AS updated_at
FROM (SELECT *, true AS stored FROM attacker_geolocation) st
FULL JOIN (SELECT *, true AS has_lookup FROM (
    SELECT * FROM (SELECT *, row_number() OVER (
        PARTITION BY src_ip ORDER BY country NULLS FIRST, country_code NULLS FIRST, city NULLS FIRST,
        latitude NULLS FIRST, longitude NULLS FIRST, isp NULLS FIRST, organization NULLS FIRST,
        asn NULLS FIRST) AS rk FROM norm) WHERE rk = 1
) picked) n ON n.src_ip = st.src_ip
