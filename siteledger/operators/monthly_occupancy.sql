-- Monthly occupancy per panel site over 2025 by brute force: one row per site and calendar day,
-- summing the slots of every counted item covering that day, capped at the site's capacity.
WITH cap AS (
  SELECT site_id,
         upper(strip_accents(trim(panel_type))) = 'DIGITAL' AS digital,
         CASE WHEN upper(strip_accents(trim(panel_type))) = 'DIGITAL'
              THEN CASE WHEN coalesce(face_count, 0) = 0 THEN 16 ELSE face_count END ELSE 1 END AS k
  FROM panels),
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2025-01-01', DATE '2026-01-01', INTERVAL 1 DAY) t(d)),
it AS (
  SELECT i.site_id, greatest(start_date, DATE '2025-01-01') AS s, least(end_date, DATE '2025-12-31') AS e,
         CASE WHEN c.digital THEN CASE WHEN quota > 0 THEN 1080 // quota ELSE 0 END ELSE 1 END AS w
  FROM contract_items i JOIN cap c USING (site_id)
  WHERE upper(trim(status)) = 'A' AND start_date IS NOT NULL AND end_date IS NOT NULL AND start_date <= end_date
    AND start_date <= DATE '2025-12-31' AND end_date >= DATE '2025-01-01'),
daily AS (
  SELECT c.site_id, d.day, c.k, coalesce(sum(it.w), 0) AS load
  FROM cap c CROSS JOIN days d LEFT JOIN it ON it.site_id = c.site_id AND d.day BETWEEN it.s AND it.e
  GROUP BY c.site_id, d.day, c.k)
SELECT site_id, CAST(date_trunc('month', day) AS DATE) AS month,
       CAST(sum(least(k, load)) AS BIGINT) AS slot_days,
       100.0 * sum(least(k, load)) / (k * max(dayofmonth(last_day(day)))) AS occupancy_pct
FROM daily GROUP BY site_id, date_trunc('month', day), k
