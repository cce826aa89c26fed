WITH latest AS (
    SELECT forecast_run_id FROM predictions WHERE forecast_run_id IS NOT NULL
    ORDER BY created_at DESC, prediction_id DESC LIMIT 1
), run AS (
    SELECT p.* FROM predictions p WHERE p.forecast_run_id IN (SELECT forecast_run_id FROM latest)
)
SELECT predicted_volume AS predicted_attacks_next_hour FROM run
ORDER BY hour_target > TIMESTAMPTZ '2026-10-21 00:00:00+00' DESC, CASE WHEN hour_target > TIMESTAMPTZ '2026-10-21 00:00:00+00' THEN hour_target END NULLS LAST,
         hour_target DESC LIMIT 1
