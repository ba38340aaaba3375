-- One rendered decision per window, alerting or not, with its streak.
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
SELECT patient_id, strftime(window_end, '%Y-%m-%d %H:%M:%S') AS window_end,
       CASE WHEN isnan(avg_heart_rate) THEN NULL ELSE printf('%.2f', avg_heart_rate)::DOUBLE END AS avg_heart_rate,
       CASE WHEN isnan(prev_avg_hr) THEN NULL ELSE printf('%.2f', prev_avg_hr)::DOUBLE END AS prev_avg_hr, alert,
       CASE WHEN alert THEN printf('CLINICAL ALERT - patient %s avg HR %.1f bpm (prev window was %.1f) - sustained over 2 windows, window ending %s',
         coalesce(patient_id, 'None'), avg_heart_rate, prev_avg_hr, strftime(window_end, '%Y-%m-%d %H:%M:%S')) END AS alert_message, alert_count
FROM s
