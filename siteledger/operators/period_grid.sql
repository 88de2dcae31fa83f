-- Period grid over 2025 by brute force: a day grid per panel face over contract items (ended
-- early by cancellation) and open holds, aggregated per month with the earliest peak day.
WITH cap AS (
  SELECT site_id, upper(strip_accents(trim(panel_type))) = 'DIGITAL' AS digital,
         CASE WHEN upper(strip_accents(trim(panel_type))) = 'DIGITAL'
              THEN CASE WHEN coalesce(face_count, 0) = 0 THEN 16 ELSE face_count END ELSE 1 END AS k
  FROM panels),
faces AS (SELECT DISTINCT p.site_id, upper(trim(f)) AS face FROM panels p, unnest(p.faces) AS u(f)),
fc AS (SELECT f.site_id, f.face, c.digital, c.k FROM faces f JOIN cap c USING (site_id)),
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2025-01-01', DATE '2026-01-01', INTERVAL 1 DAY) t(d)),
iv AS (
  SELECT site_id, upper(trim(face)) AS face, start_date AS b, coalesce(cancel_date, end_date) AS f,
         CAST(NULL AS INTEGER) AS span, quota
  FROM contract_items WHERE upper(trim(status)) IN ('A', 'C')
  UNION ALL
  SELECT site_id, upper(trim(face)), start_date, end_date, span, quota
  FROM bookings WHERE upper(trim(origin)) = 'RESERVA' AND upper(trim(status)) = 'ATIVA'),
it AS (SELECT *, greatest(b, DATE '2025-01-01') AS s, least(f, DATE '2025-12-31') AS e FROM iv
       WHERE b IS NOT NULL AND f IS NOT NULL AND b <= f AND b <= DATE '2025-12-31' AND f >= DATE '2025-01-01'),
daily AS (
  SELECT fc.site_id, fc.face, fc.k, d.day,
         coalesce(sum(CASE WHEN it.s IS NULL THEN NULL WHEN it.span IS NOT NULL THEN it.span
                           WHEN fc.digital AND it.quota > 0 THEN 1080 // it.quota ELSE 1 END), 0) AS load
  FROM fc CROSS JOIN days d LEFT JOIN it ON it.site_id = fc.site_id AND it.face = fc.face AND d.day BETWEEN it.s AND it.e
  GROUP BY fc.site_id, fc.face, fc.k, d.day)
SELECT site_id, face, CAST(date_trunc('month', day) AS DATE) AS month,
       CAST(k * count(*) AS BIGINT) AS capacity_slot_days,
       CAST(sum(least(k, load)) AS BIGINT) AS used_slot_days,
       100.0 * sum(least(k, load)) / (k * count(*)) AS pct,
       CAST(max(load) AS BIGINT) AS peak_load,
       CASE WHEN max(load) > 0 THEN arg_min(day, CASE WHEN load = mx THEN 0 ELSE 1 END * 100000 + epoch(day) / 86400) END AS peak_day
FROM (SELECT *, max(load) OVER (PARTITION BY site_id, face, date_trunc('month', day)) AS mx FROM daily)
GROUP BY site_id, face, date_trunc('month', day), k
