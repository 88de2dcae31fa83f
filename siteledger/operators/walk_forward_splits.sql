-- Walk-forward folds over distinct labelled months.
WITH s AS (SELECT DISTINCT * FROM customer_months WHERE label IS NOT NULL AND month IS NOT NULL),
m AS (SELECT month, count(*) AS n_rows, row_number() OVER (ORDER BY month) AS r, count(*) OVER () AS nm FROM s GROUP BY month),
folds AS (SELECT CAST(k AS INTEGER) AS fold FROM range(1, 100) t(k)
          WHERE 24 + 6 * (k - 1) + 6 <= (SELECT max(nm) - 6 FROM m))
SELECT f.fold, m.month, CASE WHEN m.r <= 24 + 6 * (f.fold - 1) THEN 'train' ELSE 'valid' END AS role, m.n_rows
FROM folds f JOIN m ON m.r <= 24 + 6 * (f.fold - 1) + 6
UNION ALL
SELECT 0, month, 'test', n_rows FROM m WHERE r > nm - 6
