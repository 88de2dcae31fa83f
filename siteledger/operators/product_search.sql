-- Products whose code, or else a serial number, contains '0001' (trimmed, any case).
SELECT product_id, min(product_code) AS product_code,
       CASE WHEN bool_or(coalesce(upper(trim(product_code)) LIKE '%0001%', false)) THEN 'CODE' ELSE 'SERIAL' END AS matched_by
FROM stock_moves GROUP BY product_id
HAVING bool_or(coalesce(upper(trim(product_code)) LIKE '%0001%', false)) OR bool_or(coalesce(upper(trim(serial)) LIKE '%0001%', false))
