-- Distinct patient ids, sorted by code point, null first.
SELECT DISTINCT patient_id FROM readings ORDER BY patient_id NULLS FIRST
