-- Histogram, monthly and band summaries of the stand-in score.
WITH s AS (SELECT DISTINCT * FROM customer_months WHERE label IS NOT NULL AND month IS NOT NULL),
p AS (SELECT month, (contracts_12m + 1.0) / (contracts_12m + 5.0) AS p, label AS y FROM s),
b AS (SELECT *, least(CAST(floor(p * 20) AS INTEGER), 19) AS bin,
             CAST(round_even(1000 * least(0.999, greatest(0.001, p)), 0) AS INTEGER) AS score FROM p),
grid AS (SELECT l AS label, g AS bin FROM range(0, 2) a(l), range(0, 20) c(g))
SELECT 'HIST' AS kind, CAST(grid.label AS VARCHAR) AS grp, CAST(grid.bin AS INTEGER) AS bin, count(b.p) AS n,
       avg(b.y) AS rate, avg(b.p) AS mean_p
FROM grid LEFT JOIN b ON b.y = grid.label AND b.bin = grid.bin GROUP BY grid.label, grid.bin
UNION ALL
SELECT 'MONTH', strftime(month, '%Y-%m'), NULL, count(*), avg(y), avg(p) FROM b GROUP BY strftime(month, '%Y-%m')
UNION ALL
SELECT 'BAND', CAST(CASE WHEN score < 200 THEN 1 WHEN score < 400 THEN 2 WHEN score < 600 THEN 3 WHEN score < 800 THEN 4 ELSE 5 END AS VARCHAR),
       NULL, count(*), avg(y), avg(p) FROM b GROUP BY 2
