-- Usable readings, repaired, each distinct one with the file that brought it first.
WITH repaired AS (
  SELECT "timestamp",
         translate(trim(patient_id), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS patient_id,
         CASE WHEN heart_rate NOT IN (0, 255) THEN heart_rate END AS heart_rate, spo2,
         CASE WHEN temperature > 50 THEN round((temperature - 32) / 1.8, 1) ELSE temperature END AS temperature,
         bp_systolic, bp_diastolic, fall_detection, predicted_disease, heart_rate_alert, source_file, received_at
  FROM readings
  WHERE "timestamp" >= received_at - INTERVAL 30 DAY AND trim(patient_id) <> '')
SELECT * FROM repaired
QUALIFY row_number() OVER (
  PARTITION BY "timestamp", patient_id, heart_rate, spo2, temperature, bp_systolic, bp_diastolic,
               fall_detection, predicted_disease, heart_rate_alert
  ORDER BY received_at, source_file) = 1
