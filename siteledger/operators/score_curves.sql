-- Curve points of the stand-in score at every distinct score, by brute-force counting.
WITH s AS (SELECT DISTINCT * FROM customer_months WHERE label IS NOT NULL AND month IS NOT NULL),
p AS (SELECT (contracts_12m + 1.0) / (contracts_12m + 5.0) AS p, label AS y FROM s),
tot AS (SELECT sum(y) AS pos, sum(1 - y) AS neg FROM p),
pts AS (
  SELECT t.p AS threshold,
         (SELECT count(*) FROM p WHERE p.p >= t.p AND y = 1) / tot.pos AS tpr,
         (SELECT count(*) FROM p WHERE p.p >= t.p AND y = 0) / tot.neg AS fpr,
         (SELECT avg(y) FROM p WHERE p.p >= t.p) AS precision
  FROM (SELECT DISTINCT p FROM p) t, tot)
SELECT threshold, tpr, fpr, precision, tpr - fpr AS ks, tpr - fpr = max(tpr - fpr) OVER () AS is_ks_max FROM pts
