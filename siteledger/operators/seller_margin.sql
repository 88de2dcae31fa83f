-- Seller margin over 2025 by brute force: a day grid per face, capped once for all load and once per seller.
WITH cap AS (
  SELECT site_id, upper(strip_accents(trim(panel_type))) = 'DIGITAL' AS digital,
         CASE WHEN upper(strip_accents(trim(panel_type))) = 'DIGITAL'
              THEN CASE WHEN coalesce(face_count, 0) = 0 THEN 16 ELSE face_count END ELSE 1 END AS k
  FROM panels),
faces AS (SELECT DISTINCT p.site_id, upper(trim(f)) AS face FROM panels p, unnest(p.faces) AS u(f)),
iv AS (
  SELECT site_id, upper(trim(face)) AS face, start_date AS b, coalesce(cancel_date, end_date) AS f,
         CAST(NULL AS INTEGER) AS span, quota, net_monthly, seller_id, true AS sold
  FROM contract_items WHERE upper(trim(status)) IN ('A', 'C')
  UNION ALL
  SELECT site_id, upper(trim(face)), start_date, end_date, span, quota, NULL, NULL, false
  FROM bookings WHERE upper(trim(origin)) = 'RESERVA' AND upper(trim(status)) = 'ATIVA'),
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2025-01-01', DATE '2026-01-01', INTERVAL 1 DAY) t(d)),
daily AS (
  SELECT iv.site_id, iv.face, c.k, d.day, iv.sold, iv.seller_id, iv.net_monthly,
         CASE WHEN iv.span IS NOT NULL THEN iv.span WHEN c.digital AND iv.quota > 0 THEN 1080 // iv.quota ELSE 1 END AS load
  FROM iv JOIN faces USING (site_id, face) JOIN cap c USING (site_id) JOIN days d ON d.day BETWEEN iv.b AND iv.f),
site AS (
  SELECT site_id, date_trunc('month', day) AS month, sum(u) AS used
  FROM (SELECT site_id, face, day, least(k, sum(load)) AS u FROM daily GROUP BY site_id, face, day, k) GROUP BY ALL),
own AS (
  SELECT site_id, seller_id, date_trunc('month', day) AS month, sum(u) AS used
  FROM (SELECT site_id, face, seller_id, day, least(k, sum(load)) AS u FROM daily WHERE sold GROUP BY site_id, face, seller_id, day, k) GROUP BY ALL),
periods AS (
  SELECT site_id, make_date(year, month, 1) AS period, amount FROM site_costs WHERE month IS NOT NULL AND category IS NULL
  QUALIFY row_number() OVER (PARTITION BY site_id, year, month ORDER BY loaded_at DESC, cost_id DESC) = 1),
cost AS (
  SELECT o.seller_id, o.month, sum(coalesce((SELECT CAST(p.amount AS DOUBLE) FROM periods p WHERE p.site_id = o.site_id AND p.period <= o.month
                                            ORDER BY p.period DESC LIMIT 1), 0) * CASE WHEN s.used > 0 THEN o.used / s.used ELSE 0 END) AS cost
  FROM own o JOIN site s USING (site_id, month) GROUP BY ALL),
revenue AS (
  SELECT seller_id, date_trunc('month', day) AS month, sum(CAST(coalesce(net_monthly, 0) AS DOUBLE) / dayofmonth(last_day(day))) AS revenue
  FROM daily WHERE sold GROUP BY ALL)
SELECT r.seller_id, CAST(r.month AS DATE) AS month, r.revenue, c.cost,
       CASE WHEN r.revenue > 0 THEN 100 * (r.revenue - c.cost) / r.revenue END AS margin_pct
FROM revenue r JOIN cost c ON c.month = r.month AND c.seller_id IS NOT DISTINCT FROM r.seller_id
