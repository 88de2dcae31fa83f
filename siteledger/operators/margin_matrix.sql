-- Margin matrix by brute force: every item expanded into every month it touches (open ends
-- included), and the nearest-year cost of every scope month.
WITH it AS (
  SELECT site_id, start_date, end_date, coalesce(net_total, 0) AS total,
         date_diff('month', date_trunc('month', start_date), date_trunc('month', end_date)) + 1 AS n
  FROM contract_items
  WHERE upper(trim(status)) = 'A' AND start_date IS NOT NULL AND end_date IS NOT NULL AND start_date <= end_date),
bounds AS (SELECT site_id, min(date_trunc('month', start_date)) AS f, max(date_trunc('month', end_date)) AS l FROM it GROUP BY site_id),
yc AS (
  SELECT site_id, year, coalesce(amount, 0) AS amount FROM (
    SELECT *, row_number() OVER (PARTITION BY site_id, year ORDER BY loaded_at DESC, cost_id DESC) AS rn
    FROM site_costs WHERE month IS NULL AND category IS NULL) WHERE rn = 1),
years AS (SELECT DISTINCT b.site_id, y AS year FROM bounds b, range(year(b.f), year(b.l) + 1) t(y)),
ycost AS (
  SELECT y.site_id, y.year,
         coalesce((SELECT amount FROM yc WHERE yc.site_id = y.site_id
                   ORDER BY CASE WHEN yc.year <= y.year THEN 0 ELSE 1 END, abs(yc.year - y.year) LIMIT 1), 0) AS amount
  FROM years y),
scopes AS (
  SELECT site_id, 'FULL' AS scope, f, l FROM bounds
  UNION ALL SELECT site_id, 'PERIODO', DATE '2025-01-01', DATE '2025-12-01' FROM bounds),
scope_years AS (
  SELECT s.site_id, s.scope, y AS year,
         date_diff('month', greatest(s.f, make_date(y, 1, 1)), least(s.l, make_date(y, 12, 1))) + 1 AS months
  FROM scopes s, range(year(s.f), year(s.l) + 1) t(y)),
cost AS (
  SELECT sy.site_id, sy.scope,
         sum(CAST(sy.months AS DOUBLE) * CAST(coalesce(yc.amount, (SELECT amount FROM yc x WHERE x.site_id = sy.site_id
             ORDER BY CASE WHEN x.year <= sy.year THEN 0 ELSE 1 END, abs(x.year - sy.year) LIMIT 1), 0) AS DOUBLE) / 12.0) AS cost
  FROM scope_years sy LEFT JOIN ycost yc USING (site_id, year) GROUP BY sy.site_id, sy.scope),
rev AS (
  SELECT b.site_id, 'FULL' AS scope, sum(CAST(it.total AS DOUBLE)) AS revenue FROM bounds b JOIN it USING (site_id) GROUP BY b.site_id
  UNION ALL
  SELECT it.site_id, 'PERIODO',
         sum(CAST(it.total AS DOUBLE) / it.n * greatest(0, date_diff('month', greatest(date_trunc('month', it.start_date), DATE '2025-01-01'),
                                                                least(date_trunc('month', it.end_date), DATE '2025-12-01')) + 1))
  FROM it GROUP BY it.site_id)
SELECT r.site_id, r.scope, r.revenue, c.cost, r.revenue - c.cost AS margin,
       CASE WHEN r.revenue > 0 THEN 100.0 * (r.revenue - c.cost) / r.revenue END AS margin_pct
FROM rev r JOIN cost c USING (site_id, scope)
