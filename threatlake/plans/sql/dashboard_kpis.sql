WITH active AS (
    SELECT DISTINCT s.src_ip FROM sessions s LEFT JOIN commands c ON c.session_id = s.session_id
    WHERE s.start_time >= TIMESTAMPTZ '2026-10-21 00:00:00+00' - INTERVAL 60 MINUTE
       OR c.timestamp >= TIMESTAMPTZ '2026-10-21 00:00:00+00' - INTERVAL 60 MINUTE
), known AS (
    SELECT a.src_ip FROM active a WHERE EXISTS (SELECT 1 FROM attackers t WHERE t.src_ip = a.src_ip)
), top AS (
    SELECT risk_score FROM attackers ORDER BY risk_score DESC NULLS LAST LIMIT 100
), latest AS (
    SELECT forecast_run_id FROM predictions WHERE forecast_run_id IS NOT NULL
    ORDER BY created_at DESC, prediction_id DESC LIMIT 1
), nxt AS (
    SELECT predicted_volume FROM predictions
    WHERE forecast_run_id IN (SELECT forecast_run_id FROM latest) AND hour_target IS NOT NULL
    ORDER BY hour_target, prediction_id LIMIT 1
)
SELECT (SELECT count(*) FROM known) AS active_threats,
       coalesce(round_even((SELECT avg(CAST(risk_score AS DOUBLE)) FROM top), 1), 0.0) AS avg_risk_top100,
       (SELECT count(DISTINCT cluster_group) FROM attackers) AS clusters,
       CAST(coalesce((SELECT predicted_volume FROM nxt), 0) AS BIGINT) AS next_prediction
