-- Cost composition as of 2026-10-31: the latest categorised month per site, positive categories.
WITH rows AS (
  SELECT * FROM site_costs
  WHERE category IS NOT NULL AND month IS NOT NULL AND year * 12 + month <= 2026 * 12 + 10),
latest AS (SELECT site_id, max(year * 12 + month) AS p FROM rows GROUP BY site_id),
cats AS (
  SELECT r.site_id, r.year, r.month, r.category, CAST(sum(coalesce(r.amount, 0)) AS DECIMAL(19,2)) AS amount
  FROM rows r JOIN latest l ON r.site_id = l.site_id AND r.year * 12 + r.month = l.p
  GROUP BY r.site_id, r.year, r.month, r.category HAVING sum(coalesce(r.amount, 0)) > 0)
SELECT site_id, year, month, category, amount,
       100.0 * CAST(amount AS DOUBLE) / sum(CAST(amount AS DOUBLE)) OVER (PARTITION BY site_id) AS share_pct
FROM cats
