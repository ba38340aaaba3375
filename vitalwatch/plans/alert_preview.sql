-- The first twenty rounded-mean alerts by patient and window end.
WITH w AS (
  SELECT patient_id, time_bucket(INTERVAL 2 MINUTE, timezone('UTC', "timestamp"), TIMESTAMP '1970-01-01') + INTERVAL 2 MINUTE AS window_end,
         ((200 * sum(heart_rate) + count(heart_rate)) // nullif(2 * count(heart_rate), 0))::DOUBLE / 100 AS avg_heart_rate
  FROM readings WHERE "timestamp" IS NOT NULL GROUP BY ALL),
a AS (
  SELECT * FROM (
    SELECT patient_id, window_end, avg_heart_rate,
           lag(avg_heart_rate) OVER (PARTITION BY patient_id ORDER BY window_end) AS prev_avg FROM w)
  WHERE avg_heart_rate > 100 AND prev_avg > 100)
SELECT * FROM a ORDER BY patient_id NULLS FIRST, window_end LIMIT 20
