SELECT prediction_id, (hour_target AT TIME ZONE 'UTC') AS target_time, predicted_volume,
       (created_at AT TIME ZONE 'UTC') AS created_at
FROM predictions ORDER BY hour_target DESC, prediction_id DESC LIMIT 24
