-- Monthly and accumulated returns of every symbol over 2025 from daily maximum closes.
WITH price AS (SELECT symbol, day, max(close) AS p FROM market_quotes WHERE kind = 'BAR' AND close IS NOT NULL GROUP BY symbol, day),
r AS (SELECT symbol, day,
             CASE WHEN day - lag(day) OVER (PARTITION BY symbol ORDER BY day) <= 10
                  THEN p / lag(p) OVER (PARTITION BY symbol ORDER BY day) - 1 END AS ret FROM price),
months AS (SELECT CAST(m AS DATE) AS month FROM range(DATE '2025-01-01', DATE '2026-01-01', INTERVAL 1 MONTH) t(m)),
f AS (SELECT symbol, CAST(date_trunc('month', day) AS DATE) AS month, exp(sum(ln(1 + ret))) AS factor
      FROM r WHERE ret IS NOT NULL AND 1 + ret > 0 GROUP BY symbol, date_trunc('month', day)),
spine AS (SELECT s.symbol, m.month, coalesce(f.factor, 1.0) AS factor
          FROM (SELECT DISTINCT symbol FROM price) s CROSS JOIN months m LEFT JOIN f ON f.symbol = s.symbol AND f.month = m.month)
SELECT symbol, month, (factor - 1) * 100 AS month_return,
       (exp(sum(CASE WHEN month = DATE '2025-01-01' THEN 0 ELSE ln(factor) END) OVER (PARTITION BY symbol ORDER BY month)) - 1) * 100 AS accumulated
FROM spine
