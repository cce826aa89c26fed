WITH latest AS (
    SELECT forecast_run_id FROM predictions WHERE forecast_run_id IS NOT NULL
    ORDER BY created_at DESC, prediction_id DESC LIMIT 1
), run AS (
    SELECT p.* FROM predictions p WHERE p.forecast_run_id IN (SELECT forecast_run_id FROM latest)
)
SELECT prediction_id, forecast_run_id, horizon_hours, (hour_target AT TIME ZONE 'UTC') AS target_time, predicted_volume, model_name,
       confidence_lower, confidence_upper, risk_level, note, (created_at AT TIME ZONE 'UTC') AS created_at FROM run
ORDER BY horizon_hours NULLS LAST, hour_target LIMIT 24
