-- The stream replayed file by file under each watermark delay, against the alerts of all readings.
WITH delays AS (SELECT unnest([0, 1, 3, 10, 30, 60])::INT AS d),
files AS (
  SELECT source_file, min(received_at) AS received_at, timezone('UTC', max("timestamp")) AS newest,
         row_number() OVER (ORDER BY min(received_at), source_file) AS b
  FROM readings GROUP BY source_file),
clock AS (SELECT *, max(newest) OVER (ORDER BY b) AS m FROM files),
r AS (
  SELECT f.b, patient_id, heart_rate,
         time_bucket(INTERVAL 2 MINUTE, timezone('UTC', "timestamp"), TIMESTAMP '1970-01-01') + INTERVAL 2 MINUTE AS window_end
  FROM readings JOIN files f USING (source_file) WHERE "timestamp" IS NOT NULL),
judged AS (
  SELECT d, r.*, coalesce(window_end <= clock.m - to_minutes(d), false) AS late
  FROM r CROSS JOIN delays LEFT JOIN clock ON clock.b = r.b - 2),
closed AS (
  SELECT d, patient_id, window_end, avg(heart_rate) AS mean FROM judged
  WHERE NOT late AND window_end <= (SELECT max(m) FROM clock) - to_minutes(d) GROUP BY ALL),
live AS (
  SELECT d, patient_id, window_end FROM closed
  QUALIFY mean > 100 AND lag(mean) OVER (PARTITION BY d, patient_id ORDER BY window_end) > 100),
history AS (
  SELECT patient_id, window_end FROM (SELECT patient_id, window_end, avg(heart_rate) AS mean FROM r GROUP BY ALL)
  QUALIFY mean > 100 AND lag(mean) OVER (PARTITION BY patient_id ORDER BY window_end) > 100),
found AS (
  SELECT live.*, EXISTS (SELECT 1 FROM history h WHERE h.patient_id IS NOT DISTINCT FROM live.patient_id AND h.window_end = live.window_end) AS shared,
         (SELECT timezone('UTC', min(received_at)) FROM clock WHERE m >= live.window_end + to_minutes(live.d)) AS came
  FROM live)
SELECT d AS delay_minutes,
  (SELECT count(*) FROM judged j WHERE j.d = delays.d AND late) AS late_rows,
  (SELECT count(*) FROM closed c WHERE c.d = delays.d) AS closed_windows,
  (SELECT count(*) FROM live l WHERE l.d = delays.d) AS live_alerts,
  (SELECT count(*) FROM history) - (SELECT count(*) FROM found f WHERE f.d = delays.d AND shared) AS missed_alerts,
  (SELECT count(*) FROM found f WHERE f.d = delays.d AND NOT shared) AS false_alerts,
  (SELECT avg(epoch_us(came) - epoch_us(window_end)) / 1e6 FROM found f WHERE f.d = delays.d) AS mean_wait_seconds
FROM delays
