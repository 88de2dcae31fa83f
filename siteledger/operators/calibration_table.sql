-- Calibration bins of the stand-in score, ranking rows with a plain window.
WITH s AS (SELECT DISTINCT * FROM customer_months WHERE label IS NOT NULL AND month IS NOT NULL),
r AS (SELECT (contracts_12m + 1.0) / (contracts_12m + 5.0) AS p, label AS y,
             row_number() OVER (ORDER BY (contracts_12m + 1.0) / (contracts_12m + 5.0), company_id, month) AS rk,
             count(*) OVER () AS n FROM s)
SELECT CASE WHEN n <= 1 THEN 1 ELSE greatest(1, CAST(ceil((rk - 1) * 10.0 / (n - 1)) AS INTEGER)) END AS bin,
       count(*) AS n, avg(p) AS mean_p, avg(y) AS observed, avg(y) - avg(p) AS gap
FROM r GROUP BY 1
