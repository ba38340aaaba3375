-- Runs of two or more high windows, with lowest oxygen, falls and the most frequent disease label.
WITH r AS (
  SELECT *, time_bucket(INTERVAL 2 MINUTE, timezone('UTC', "timestamp"), TIMESTAMP '1970-01-01') + INTERVAL 2 MINUTE AS window_end
  FROM readings WHERE "timestamp" IS NOT NULL),
w AS (SELECT patient_id, window_end, avg(heart_rate) AS mean FROM r GROUP BY ALL),
n AS (
  SELECT *, count(*) FILTER (WHERE NOT coalesce(mean > 100, false)) OVER (PARTITION BY patient_id ORDER BY window_end) AS run
  FROM w),
e AS (
  SELECT patient_id, run, min(window_end) AS first_window_end, max(window_end) AS last_window_end, count(*) AS high_windows, max(mean) AS peak_avg_hr
  FROM n WHERE mean > 100 GROUP BY ALL HAVING count(*) >= 2),
m AS (
  SELECT e.*, r.spo2, lower(trim(r.fall_detection)) AS fall, lower(trim(r.predicted_disease)) AS disease
  FROM e JOIN r ON r.patient_id IS NOT DISTINCT FROM e.patient_id AND r.window_end BETWEEN e.first_window_end AND e.last_window_end),
d AS (
  SELECT patient_id, run, disease, row_number() OVER (PARTITION BY patient_id, run ORDER BY count(*) DESC, disease) AS place
  FROM m WHERE disease NOT IN ('', 'none') GROUP BY patient_id, run, disease)
SELECT m.patient_id, first_window_end, last_window_end, high_windows, peak_avg_hr, min(spo2) AS lowest_spo2,
  count(*) FILTER (WHERE fall = 'yes') AS falls, any_value(d.disease) AS top_disease
FROM m LEFT JOIN d ON d.patient_id IS NOT DISTINCT FROM m.patient_id AND d.run = m.run AND d.place = 1
GROUP BY m.patient_id, m.run, first_window_end, last_window_end, high_windows, peak_avg_hr
