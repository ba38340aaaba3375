-- Windows whose mean oxygen saturation and the previous window's are both below 90.
WITH w AS (
  SELECT patient_id, time_bucket(INTERVAL 2 MINUTE, timezone('UTC', "timestamp"), TIMESTAMP '1970-01-01') + INTERVAL 2 MINUTE AS window_end, avg(spo2) AS avg_spo2
  FROM oximeter_readings WHERE "timestamp" IS NOT NULL GROUP BY ALL),
d AS (
  SELECT *, lag(avg_spo2) OVER (PARTITION BY patient_id ORDER BY window_end) AS prev_avg_spo2 FROM w)
SELECT patient_id, window_end, avg_spo2, prev_avg_spo2 FROM d
WHERE avg_spo2 < 90 AND prev_avg_spo2 < 90
