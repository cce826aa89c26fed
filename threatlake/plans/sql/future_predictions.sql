WITH latest AS (
    SELECT forecast_run_id FROM predictions WHERE forecast_run_id IS NOT NULL
    ORDER BY created_at DESC, prediction_id DESC LIMIT 1
), run AS (
    SELECT p.* FROM predictions p WHERE p.forecast_run_id IN (SELECT forecast_run_id FROM latest)
)
SELECT (hour_target AT TIME ZONE 'UTC') AS predicted_hour, horizon_hours,
       predicted_volume AS predicted_attacks, confidence_lower AS low_estimate,
       confidence_upper AS high_estimate, risk_level, model_name
FROM run WHERE hour_target > TIMESTAMPTZ '2026-10-21 00:00:00+00' ORDER BY hour_target LIMIT 24
