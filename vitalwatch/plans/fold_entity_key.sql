-- Each distinct record number folded into 1..20 with its zero-padded patient id.
SELECT patient_number, folded_key, printf('P%03d', folded_key) AS patient_id FROM (
  SELECT DISTINCT patient_number, ((((patient_number - 1) % 20) + 20) % 20 + 1)::INT AS folded_key
  FROM patient_records)
