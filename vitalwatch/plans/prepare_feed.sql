-- The vitals feed built from exported records: folded ids, two-second spacing, feed column names.
WITH f AS (
  SELECT TIMESTAMP '2024-01-15 08:00:00' + to_seconds(2 * (row_number() OVER (ORDER BY patient_number) - 1)) AS "timestamp",
         printf('P%03d', ((((patient_number - 1) % 20) + 20) % 20 + 1)::INT) AS patient_id,
         heart_rate_bpm::INT AS heart_rate, spo2_level_pct::INT AS spo2, body_temperature_c AS temperature,
         systolic_bp_mmhg::INT AS bp_systolic, diastolic_bp_mmhg::INT AS bp_diastolic,
         fall_detection, predicted_disease, heart_rate_alert
  FROM patient_records)
SELECT * FROM f
