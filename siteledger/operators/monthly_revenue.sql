-- Monthly revenue over 2025 (clipped) by brute force: one share row per item and window month.
WITH it AS (
  SELECT site_id, coalesce(net_total, 0) AS total,
         greatest(start_date, DATE '2025-01-01') AS s, least(end_date, DATE '2025-12-31') AS e
  FROM contract_items
  WHERE upper(trim(status)) = 'A' AND start_date IS NOT NULL AND end_date IS NOT NULL AND start_date <= end_date
    AND start_date <= DATE '2025-12-31' AND end_date >= DATE '2025-01-01'),
months AS (SELECT CAST(m AS DATE) AS month FROM range(DATE '2025-01-01', DATE '2026-01-01', INTERVAL 1 MONTH) t(m)),
spine AS (SELECT DISTINCT it.site_id, months.month FROM it, months),
shares AS (
  SELECT it.site_id, m.month,
         CAST(it.total AS DOUBLE) / (date_diff('month', date_trunc('month', it.s), date_trunc('month', it.e)) + 1) AS share
  FROM it JOIN months m ON m.month BETWEEN date_trunc('month', it.s) AND date_trunc('month', it.e)),
rev AS (
  SELECT s.site_id, s.month, coalesce(sum(sh.share), 0) AS revenue, count(sh.share) > 0 AS occupied
  FROM spine s LEFT JOIN shares sh USING (site_id, month) GROUP BY s.site_id, s.month),
base AS (
  SELECT r.*, (SELECT min(month) FROM rev x WHERE x.site_id = r.site_id AND x.revenue > 0) AS first_pos FROM rev r)
SELECT b.site_id, b.month, b.revenue,
       CASE WHEN b.month >= b.first_pos
            THEN 100.0 * (b.revenue / (SELECT revenue FROM rev x WHERE x.site_id = b.site_id AND x.month = b.first_pos) - 1) END AS growth_pct,
       b.occupied
FROM base b
