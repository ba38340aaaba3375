-- Gap-free position in record-number order and the event time two seconds per position.
SELECT patient_number, position, TIMESTAMP '2024-01-15 08:00:00' + to_seconds(2 * position) AS "timestamp"
FROM (SELECT patient_number, row_number() OVER (ORDER BY patient_number) - 1 AS position FROM patient_records)
