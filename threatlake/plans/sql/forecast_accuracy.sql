WITH volume AS (
    SELECT date_trunc('hour', timestamp) AS hour, count(*) AS n FROM auth_attempts GROUP BY ALL
), judged AS (
    SELECT p.*, coalesce(v.n, 0) AS actual
    FROM predictions p LEFT JOIN volume v ON v.hour = date_trunc('hour', p.hour_target)
    WHERE date_trunc('hour', p.hour_target) >= (SELECT min(hour) FROM volume)
      AND date_trunc('hour', p.hour_target) < TIMESTAMPTZ '2026-10-21 00:00:00+00'
)
SELECT model_name, horizon_hours, count(*) AS forecasts,
       avg(abs(predicted_volume - actual)) AS mean_abs_error, avg(predicted_volume - actual) AS bias,
       avg(CASE WHEN actual BETWEEN confidence_lower AND confidence_upper THEN 1.0 ELSE 0.0 END)
           FILTER (confidence_lower IS NOT NULL AND confidence_upper IS NOT NULL) AS within_bounds
FROM judged GROUP BY model_name, horizon_hours
