-- Basket index by brute force: member returns against each member's previous bar, averaged over
-- the members with a return (equal weights), chained from 100 with a running product.
WITH bars AS (
  SELECT symbol, day, arg_max(close, (fetched_at, close)) AS close
  FROM market_quotes WHERE kind = 'BAR' AND close IS NOT NULL AND segment = 'OOH_BASKET' GROUP BY symbol, day),
r AS (SELECT symbol, day, close / lag(close) OVER (PARTITION BY symbol ORDER BY day) - 1 AS ret FROM bars),
d AS (SELECT day, count(ret) AS n_members,
             CASE WHEN count(ret) > 0 THEN sum(ret * (1.0 / 23)) / sum(CASE WHEN ret IS NOT NULL THEN 1.0 / 23 END) ELSE 0.0 END AS day_return
      FROM r GROUP BY day),
c AS (SELECT *, row_number() OVER (ORDER BY day) AS rn FROM d)
SELECT day, 100 * exp(sum(CASE WHEN rn = 1 THEN 0 ELSE ln(1 + day_return) END) OVER (ORDER BY day)) AS index_value,
       day_return, CAST(n_members AS INTEGER) AS n_members
FROM c
