-- Every window with its alert flag and the alert count of its current high run.
WITH w AS (
  SELECT patient_id, time_bucket(INTERVAL 2 MINUTE, timezone('UTC', "timestamp"), TIMESTAMP '1970-01-01') + INTERVAL 2 MINUTE AS window_end, avg(heart_rate) AS avg_heart_rate
  FROM readings WHERE "timestamp" IS NOT NULL GROUP BY ALL),
d AS (
  SELECT *, coalesce(avg_heart_rate > 100 AND NOT isnan(avg_heart_rate) AND prev_avg_hr > 100 AND NOT isnan(prev_avg_hr), false) AS alert
  FROM (SELECT *, lag(avg_heart_rate) OVER k AS prev_avg_hr, row_number() OVER k AS rn
        FROM w WINDOW k AS (PARTITION BY patient_id ORDER BY window_end))),
s AS (
  SELECT *, (rn - max(CASE WHEN NOT alert THEN rn END) OVER (PARTITION BY patient_id ORDER BY window_end
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::INT AS alert_count
  FROM d)
SELECT patient_id, window_end, avg_heart_rate, alert, alert_count FROM s
