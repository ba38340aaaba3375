-- Every window with the patient's previous window mean, end and the gap in seconds.
WITH w AS (
  SELECT patient_id, time_bucket(INTERVAL 2 MINUTE, timezone('UTC', "timestamp"), TIMESTAMP '1970-01-01') + INTERVAL 2 MINUTE AS window_end, avg(heart_rate) AS avg_heart_rate
  FROM readings WHERE "timestamp" IS NOT NULL GROUP BY ALL)
SELECT patient_id, window_end, avg_heart_rate,
       lag(avg_heart_rate) OVER k AS prev_avg_hr,
       lag(window_end) OVER k AS prev_window_end,
       date_diff('second', lag(window_end) OVER k, window_end) AS gap_seconds
FROM w WINDOW k AS (PARTITION BY patient_id ORDER BY window_end)
