-- Row count and unrounded mean of every vital sign per patient and window.
SELECT patient_id, time_bucket(INTERVAL 2 MINUTE, timezone('UTC', "timestamp"), TIMESTAMP '1970-01-01') + INTERVAL 2 MINUTE AS window_end, count(*) AS reading_count,
       avg(heart_rate) AS avg_heart_rate, avg(spo2) AS avg_spo2, avg(temperature) AS avg_temperature,
       avg(bp_systolic) AS avg_bp_systolic, avg(bp_diastolic) AS avg_bp_diastolic
FROM readings WHERE "timestamp" IS NOT NULL
GROUP BY ALL
