-- As sustained_alerts, but the previous window must end exactly 2 minutes earlier.
WITH w AS (
  SELECT patient_id, time_bucket(INTERVAL 2 MINUTE, timezone('UTC', "timestamp"), TIMESTAMP '1970-01-01') + INTERVAL 2 MINUTE AS window_end, avg(heart_rate) AS avg_heart_rate
  FROM readings WHERE "timestamp" IS NOT NULL GROUP BY ALL),
d AS (
  SELECT *, lag(avg_heart_rate) OVER k AS prev_avg_hr, lag(window_end) OVER k AS prev_end
  FROM w WINDOW k AS (PARTITION BY patient_id ORDER BY window_end))
SELECT patient_id, window_end, avg_heart_rate, prev_avg_hr FROM d
WHERE avg_heart_rate > 100 AND prev_avg_hr > 100 AND prev_end = window_end - INTERVAL 2 MINUTE
