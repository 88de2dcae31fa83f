-- Classification metrics of the stand-in score by brute force: AUC over all positive-negative
-- pairs, precision and recall at every distinct threshold.
WITH s AS (
  SELECT DISTINCT * FROM customer_months WHERE label IS NOT NULL AND month IS NOT NULL),
p AS (SELECT (contracts_12m + 1.0) / (contracts_12m + 5.0) AS p, label AS y FROM s),
tot AS (SELECT sum(y) AS pos, sum(1 - y) AS neg, count(*) AS n FROM p),
pairs AS (
  SELECT sum(CASE WHEN a.p > b.p THEN 1.0 WHEN a.p = b.p THEN 0.5 ELSE 0 END) AS wins
  FROM (SELECT p FROM p WHERE y = 1) a, (SELECT p FROM p WHERE y = 0) b),
th AS (SELECT DISTINCT p AS t FROM p),
curve AS (
  SELECT t, (SELECT count(*) FROM p WHERE p >= t AND y = 1) AS tp, (SELECT count(*) FROM p WHERE p >= t AND y = 0) AS fp,
         (SELECT count(*) FROM p WHERE p = t AND y = 1) AS pos_at
  FROM th)
SELECT tot.n,
       pairs.wins / (tot.pos * tot.neg) AS roc_auc,
       (SELECT sum(pos_at / tot.pos * tp / (tp + fp)) FROM curve) AS avg_precision,
       (SELECT avg(-(y * ln(least(greatest(p, 1e-15), 1 - 1e-15)) + (1 - y) * ln(1 - least(greatest(p, 1e-15), 1 - 1e-15)))) FROM p) AS log_loss,
       (SELECT avg((p - y) * (p - y)) FROM p) AS brier,
       (SELECT max(tp / tot.pos - fp / tot.neg) FROM curve) AS ks,
       (SELECT count(*) FROM p WHERE p >= 0.5 AND y = 1) AS tp,
       (SELECT count(*) FROM p WHERE p >= 0.5 AND y = 0) AS fp,
       (SELECT count(*) FROM p WHERE p < 0.5 AND y = 0) AS tn,
       (SELECT count(*) FROM p WHERE p < 0.5 AND y = 1) AS fn,
       (SELECT CASE WHEN count(*) > 0 THEN avg(y) END FROM p WHERE p >= 0.5) AS precision,
       (SELECT count(*) FROM p WHERE p >= 0.5 AND y = 1) / tot.pos AS recall
FROM tot, pairs
