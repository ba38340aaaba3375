-- Chance of an alert within 10 minutes, from past windows with similar present and previous means.
WITH w AS (
  SELECT patient_id, time_bucket(INTERVAL 2 MINUTE, timezone('UTC', "timestamp"), TIMESTAMP '1970-01-01') + INTERVAL 2 MINUTE AS window_end,
         avg(heart_rate) AS mean
  FROM readings WHERE "timestamp" IS NOT NULL GROUP BY ALL),
p AS (SELECT *, lag(mean) OVER (PARTITION BY patient_id ORDER BY window_end) AS prev FROM w),
j AS (
  SELECT *, coalesce(bool_or(mean > 100 AND prev > 100) OVER (
           PARTITION BY patient_id ORDER BY window_end
           RANGE BETWEEN INTERVAL 1 MICROSECOND FOLLOWING AND INTERVAL 10 MINUTE FOLLOWING), false) AS soon
  FROM p),
low AS (
  SELECT *, CASE WHEN mean IS NULL THEN 0 ELSE least(floor(mean / 3), 49) + 1 END AS b1,
         CASE WHEN prev IS NULL THEN 0 ELSE least(floor(prev / 3), 49) + 1 END AS b2
  FROM j WHERE mean IS NULL OR mean <= 100),
past AS (SELECT * FROM low WHERE window_end <= TIMESTAMP '2024-01-20 07:50:00'),
every AS (SELECT (count(*) FILTER (WHERE soon) + 1) / (count(*) + 2) AS rate FROM past),
band AS (SELECT b1, count(*) AS n, count(*) FILTER (WHERE soon) AS hits FROM past GROUP BY b1),
pair AS (SELECT b1, b2, count(*) AS n, count(*) FILTER (WHERE soon) AS hits FROM past GROUP BY b1, b2)
SELECT low.patient_id, low.window_end, low.window_end > TIMESTAMP '2024-01-20 08:00:00' AS held_out,
       (coalesce(pair.hits, 0) + 20 * (coalesce(band.hits, 0) + 20 * every.rate) / (coalesce(band.n, 0) + 20)) / (coalesce(pair.n, 0) + 20) AS risk,
       low.soon AS alerts_soon
FROM low CROSS JOIN every LEFT JOIN band USING (b1) LEFT JOIN pair ON pair.b1 = low.b1 AND pair.b2 = low.b2
