-- Heart-rate mean, count, minimum and maximum per patient and 2-minute window.
SELECT patient_id, time_bucket(INTERVAL 2 MINUTE, timezone('UTC', "timestamp"), TIMESTAMP '1970-01-01') + INTERVAL 2 MINUTE AS window_end,
       avg(heart_rate) AS avg_heart_rate, count(*) AS reading_count,
       min(heart_rate) AS min_hr, max(heart_rate) AS max_hr
FROM readings WHERE "timestamp" IS NOT NULL
GROUP BY ALL
