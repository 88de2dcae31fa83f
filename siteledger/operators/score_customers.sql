-- Stand-in scores and bands of every company in the latest panel month.
WITH l AS (SELECT * FROM customer_months WHERE month = (SELECT max(month) FROM customer_months)),
s AS (SELECT company_id, month,
             CAST(round_even(1000 * least(0.999, greatest(0.001, (contracts_12m + 1.0) / (contracts_12m + 5.0))), 0) AS INTEGER) AS score
      FROM l)
SELECT company_id, max(month) AS month, max(score) AS score,
       CASE WHEN max(score) < 200 THEN 1 WHEN max(score) < 400 THEN 2 WHEN max(score) < 600 THEN 3 WHEN max(score) < 800 THEN 4 ELSE 5 END AS band
FROM s GROUP BY company_id
