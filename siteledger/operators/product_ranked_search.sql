-- Top 20 products for 'EQ-00-0001': exact code, then prefix, then containing.
SELECT CAST(row_number() OVER (ORDER BY match_rank, product_code, product_id) AS INTEGER) AS position, product_id, product_code,
       CAST(match_rank AS INTEGER) AS match_rank
FROM (SELECT DISTINCT product_id, product_code,
             CASE WHEN upper(trim(product_code)) = 'EQ-00-0001' THEN 1 WHEN upper(trim(product_code)) LIKE 'EQ-00-0001%' THEN 2
                  WHEN upper(trim(product_code)) LIKE '%EQ-00-0001%' THEN 3 END AS match_rank
      FROM stock_moves) WHERE match_rank IS NOT NULL
ORDER BY position LIMIT 20
