-- Per delivered file: rows and counts of each kind of dirty reading.
SELECT source_file, received_at, count(*) AS rows,
       count(*) FILTER (WHERE "timestamp" IS NULL) AS null_timestamps,
       count(*) FILTER (WHERE patient_id IS NULL) AS null_patient_ids,
       count(*) FILTER (WHERE heart_rate IS NULL) AS null_heart_rates,
       count(*) FILTER (WHERE heart_rate = 0) AS lead_off_readings,
       count(*) FILTER (WHERE heart_rate = 255) AS sensor_error_readings,
       count(*) FILTER (WHERE temperature > 50) AS fahrenheit_temperatures,
       count(*) FILTER (WHERE "timestamp" < received_at - INTERVAL 30 DAY) AS reset_clock_readings,
       count(*) - count(DISTINCT ("timestamp", patient_id, heart_rate, spo2, temperature, bp_systolic,
                                  bp_diastolic, fall_detection, predicted_disease, heart_rate_alert)) AS repeated_rows
FROM readings GROUP BY source_file, received_at
