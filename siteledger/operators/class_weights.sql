-- Class counts, shares and balancing weights over distinct labelled rows.
WITH s AS (SELECT DISTINCT * FROM customer_months WHERE label IS NOT NULL AND month IS NOT NULL)
SELECT CAST(label AS INTEGER) AS label, count(*) AS n, count(*) / (SELECT count(*) FROM s) AS share,
       (SELECT count(*) FROM s) / (2.0 * count(*)) AS weight
FROM s GROUP BY label
