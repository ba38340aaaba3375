-- Windows whose rounded mean heart rate is strictly above 100.
SELECT * FROM (
  SELECT patient_id, time_bucket(INTERVAL 2 MINUTE, timezone('UTC', "timestamp"), TIMESTAMP '1970-01-01') + INTERVAL 2 MINUTE AS window_end,
         ((200 * sum(heart_rate) + count(heart_rate)) // nullif(2 * count(heart_rate), 0))::DOUBLE / 100 AS avg_heart_rate,
         count(*) AS reading_count
  FROM readings WHERE "timestamp" IS NOT NULL GROUP BY ALL)
WHERE avg_heart_rate > 100
