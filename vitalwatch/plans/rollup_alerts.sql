-- Stored windows taken per patient by batch then window end; alert when this and the preceding row are high.
SELECT patient_id, window_end, avg_heart_rate, prev_avg_hr, batch_id FROM (
  SELECT patient_id, timezone('UTC', window_end) AS window_end, avg_heart_rate, batch_id,
         lag(avg_heart_rate) OVER (PARTITION BY patient_id ORDER BY batch_id, window_end) AS prev_avg_hr
  FROM window_rollups)
WHERE coalesce(avg_heart_rate > 100 AND NOT isnan(avg_heart_rate), false)
  AND coalesce(prev_avg_hr > 100 AND NOT isnan(prev_avg_hr), false)
