-- Per patient and 2-minute window: the window's high verdict (unrounded mean
-- strictly above 100) and how many device labels disagree with it.
WITH w AS (
    SELECT patient_id,
           time_bucket(INTERVAL 2 MINUTE, timezone('UTC', "timestamp"), TIMESTAMP '1970-01-01') + INTERVAL 2 MINUTE AS window_end,
           avg(heart_rate) AS avg_heart_rate,
           count(*) AS reading_count,
           count(heart_rate_alert) AS labelled,
           count(*) FILTER (WHERE heart_rate_alert = 'High') AS label_high
    FROM readings
    WHERE "timestamp" IS NOT NULL
    GROUP BY ALL
)
SELECT patient_id, window_end, avg_heart_rate,
       coalesce(avg_heart_rate > 100 AND NOT isnan(avg_heart_rate), false) AS window_high,
       reading_count, labelled, label_high,
       CASE WHEN coalesce(avg_heart_rate > 100 AND NOT isnan(avg_heart_rate), false)
            THEN labelled - label_high ELSE label_high END AS disagreeing
FROM w
