-- Period margin over 2025 by brute force: item revenue by days per month, as-of monthly cost by
-- ordering earlier periods, charged when the site has slot-days in the month (no brand filter).
WITH cap AS (
  SELECT site_id, upper(strip_accents(trim(panel_type))) = 'DIGITAL' AS digital,
         CASE WHEN upper(strip_accents(trim(panel_type))) = 'DIGITAL'
              THEN CASE WHEN coalesce(face_count, 0) = 0 THEN 16 ELSE face_count END ELSE 1 END AS k
  FROM panels),
faces AS (SELECT DISTINCT p.site_id, upper(trim(f)) AS face FROM panels p, unnest(p.faces) AS u(f)),
iv AS (
  SELECT site_id, upper(trim(face)) AS face, start_date AS b, coalesce(cancel_date, end_date) AS f, net_monthly, 'C' AS kind
  FROM contract_items WHERE upper(trim(status)) IN ('A', 'C')
  UNION ALL
  SELECT site_id, upper(trim(face)), start_date, end_date, NULL, 'R'
  FROM bookings WHERE upper(trim(origin)) = 'RESERVA' AND upper(trim(status)) = 'ATIVA'),
it AS (SELECT *, greatest(b, DATE '2025-01-01') AS s, least(f, DATE '2025-12-31') AS e FROM iv
       WHERE b IS NOT NULL AND f IS NOT NULL AND b <= f AND b <= DATE '2025-12-31' AND f >= DATE '2025-01-01'),
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2025-01-01', DATE '2026-01-01', INTERVAL 1 DAY) t(d)),
months AS (SELECT CAST(m AS DATE) AS month FROM range(DATE '2025-01-01', DATE '2026-01-01', INTERVAL 1 MONTH) t(m)),
rev AS (
  SELECT it.site_id, CAST(date_trunc('month', d.day) AS DATE) AS month,
         sum(CAST(coalesce(it.net_monthly, 0) AS DOUBLE) / dayofmonth(last_day(d.day))) AS revenue
  FROM it JOIN days d ON d.day BETWEEN it.s AND it.e WHERE it.kind = 'C' GROUP BY it.site_id, date_trunc('month', d.day)),
busy AS (
  SELECT DISTINCT it.site_id, CAST(date_trunc('month', d.day) AS DATE) AS month
  FROM it JOIN faces fc ON fc.site_id = it.site_id AND fc.face = it.face
  JOIN days d ON d.day BETWEEN it.s AND it.e),
mc AS (
  SELECT site_id, make_date(year, month, 1) AS period, amount FROM (
    SELECT *, row_number() OVER (PARTITION BY site_id, year, month ORDER BY loaded_at DESC, cost_id DESC) AS rn
    FROM site_costs WHERE month IS NOT NULL AND category IS NULL) WHERE rn = 1),
spine AS (SELECT cap.site_id, months.month FROM cap, months)
SELECT s.site_id, s.month, coalesce(r.revenue, 0) AS revenue,
       CASE WHEN b.site_id IS NULL THEN 0.0 ELSE CAST(coalesce((SELECT amount FROM mc WHERE mc.site_id = s.site_id AND mc.period <= s.month
                   ORDER BY mc.period DESC LIMIT 1), 0) AS DOUBLE) END AS cost,
       CASE WHEN coalesce(r.revenue, 0) > 0 THEN 100.0 * (coalesce(r.revenue, 0) -
            CASE WHEN b.site_id IS NULL THEN 0.0 ELSE CAST(coalesce((SELECT amount FROM mc WHERE mc.site_id = s.site_id AND mc.period <= s.month
                   ORDER BY mc.period DESC LIMIT 1), 0) AS DOUBLE) END) / coalesce(r.revenue, 0) END AS margin_pct
FROM spine s LEFT JOIN rev r USING (site_id, month) LEFT JOIN busy b USING (site_id, month)
