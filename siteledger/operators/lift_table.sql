-- Lift by decile of the stand-in score, ranking rows with a plain window.
WITH s AS (SELECT DISTINCT * FROM customer_months WHERE label IS NOT NULL AND month IS NOT NULL),
r AS (SELECT company_id, month, label AS y,
             row_number() OVER (ORDER BY (contracts_12m + 1.0) / (contracts_12m + 5.0) DESC, company_id, month) AS rk,
             count(*) OVER () AS n FROM s),
d AS (SELECT *, CASE WHEN n <= 1 THEN 1 ELSE greatest(1, CAST(ceil((rk - 1) * 10.0 / (n - 1)) AS INTEGER)) END AS decile FROM r),
tot AS (SELECT count(*) AS total_n, sum(y) AS pos FROM r),
per AS (SELECT decile, count(*) AS n, sum(y) AS positives FROM d GROUP BY decile)
SELECT decile, per.n, positives, positives / per.n AS rate, (positives / per.n) / (tot.pos / tot.total_n) AS lift,
       sum(positives) OVER (ORDER BY decile) / tot.pos AS cum_recall
FROM per, tot
UNION ALL
SELECT 0, count(*), sum(y), sum(y) / count(*), (sum(y) / count(*)) / (any_value(tot.pos) / any_value(tot.total_n)), sum(y) / any_value(tot.pos)
FROM d, tot WHERE rk <= ceil(0.1 * tot.total_n)
