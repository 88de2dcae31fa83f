-- Face occupancy over 2025 by brute force: a day grid per panel face with the uncapped load.
WITH cap AS (
  SELECT site_id, upper(strip_accents(trim(panel_type))) = 'DIGITAL' AS digital,
         CASE WHEN upper(strip_accents(trim(panel_type))) = 'DIGITAL'
              THEN CASE WHEN coalesce(face_count, 0) = 0 THEN 16 ELSE face_count END ELSE 1 END AS k
  FROM panels),
faces AS (SELECT DISTINCT p.site_id, upper(trim(f)) AS face FROM panels p, unnest(p.faces) AS u(f)),
fc AS (SELECT f.site_id, f.face, c.digital, c.k FROM faces f JOIN cap c USING (site_id)),
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2025-01-01', DATE '2026-01-01', INTERVAL 1 DAY) t(d)),
it AS (
  SELECT site_id, upper(trim(face)) AS face, greatest(start_date, DATE '2025-01-01') AS s,
         least(end_date, DATE '2025-12-31') AS e, quota
  FROM contract_items
  WHERE upper(trim(coalesce(status, 'A'))) = 'A' AND start_date IS NOT NULL AND end_date IS NOT NULL
    AND start_date <= end_date AND start_date <= DATE '2025-12-31' AND end_date >= DATE '2025-01-01'),
daily AS (
  SELECT fc.site_id, fc.face, fc.k, d.day,
         coalesce(sum(CASE WHEN fc.digital AND it.quota = 1080 THEN 2 WHEN it.s IS NOT NULL THEN 1 END), 0) AS load
  FROM fc CROSS JOIN days d LEFT JOIN it ON it.site_id = fc.site_id AND it.face = fc.face AND d.day BETWEEN it.s AND it.e
  GROUP BY fc.site_id, fc.face, fc.k, d.day)
SELECT site_id, face, CAST(k AS INTEGER) AS capacity,
       CAST(sum(least(k, load)) AS BIGINT) AS used_slot_days,
       CAST(k * count(*) - sum(least(k, load)) AS BIGINT) AS free_slot_days,
       100.0 * sum(least(k, load)) / (k * count(*)) AS pct,
       CAST(max(load) AS BIGINT) AS peak,
       CAST(count(*) FILTER (WHERE load > k) AS BIGINT) AS conflict_days,
       CASE WHEN count(*) FILTER (WHERE load > k) > 0 THEN 'com_conflito'
            WHEN sum(least(k, load)) > 0 THEN 'ocupado' ELSE 'livre' END AS status
FROM daily GROUP BY site_id, face, k
