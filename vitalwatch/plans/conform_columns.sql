-- Record columns renamed to the feed's names and types.
SELECT patient_number, heart_rate_bpm::INT AS heart_rate, spo2_level_pct::INT AS spo2,
       body_temperature_c AS temperature, systolic_bp_mmhg::INT AS bp_systolic,
       diastolic_bp_mmhg::INT AS bp_diastolic, fall_detection, predicted_disease, heart_rate_alert
FROM patient_records
