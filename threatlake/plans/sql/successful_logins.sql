SELECT count(*) FILTER (WHERE is_success AND timestamp >= TIMESTAMPTZ '2026-10-21 00:00:00+00' - INTERVAL 5 MINUTE)
       AS successful_logins_last_5m
FROM auth_attempts
