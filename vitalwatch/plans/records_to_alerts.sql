-- Rounded-mean sustained alerts over the feed prepared from exported records.
WITH f AS (
  SELECT TIMESTAMP '2024-01-15 08:00:00' + to_seconds(2 * (row_number() OVER (ORDER BY patient_number) - 1)) AS "timestamp",
         printf('P%03d', ((((patient_number - 1) % 20) + 20) % 20 + 1)::INT) AS patient_id,
         heart_rate_bpm::INT AS heart_rate, spo2_level_pct::INT AS spo2, body_temperature_c AS temperature,
         systolic_bp_mmhg::INT AS bp_systolic, diastolic_bp_mmhg::INT AS bp_diastolic,
         fall_detection, predicted_disease, heart_rate_alert
  FROM patient_records),
w AS (
  SELECT patient_id, time_bucket(INTERVAL 2 MINUTE, "timestamp", TIMESTAMP '1970-01-01') + INTERVAL 2 MINUTE AS window_end,
         ((200 * sum(heart_rate) + count(heart_rate)) // nullif(2 * count(heart_rate), 0))::DOUBLE / 100 AS avg_heart_rate
  FROM f GROUP BY ALL)
SELECT * FROM (
  SELECT patient_id, window_end, avg_heart_rate,
         lag(avg_heart_rate) OVER (PARTITION BY patient_id ORDER BY window_end) AS prev_avg FROM w)
WHERE avg_heart_rate > 100 AND prev_avg > 100
