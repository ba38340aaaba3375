-- Windows whose systolic mean and the previous window's systolic mean both exceed 140.
WITH w AS (
  SELECT patient_id, time_bucket(INTERVAL 2 MINUTE, timezone('UTC', "timestamp"), TIMESTAMP '1970-01-01') + INTERVAL 2 MINUTE AS window_end, avg(bp_systolic) AS avg_value
  FROM readings WHERE "timestamp" IS NOT NULL GROUP BY ALL),
d AS (
  SELECT *, lag(avg_value) OVER (PARTITION BY patient_id ORDER BY window_end) AS prev_avg_value FROM w)
SELECT patient_id, window_end, avg_value, prev_avg_value FROM d
WHERE avg_value > 140 AND prev_avg_value > 140
