-- Per order: lines, net quantity sold and distinct lots and serials, over movements that are
-- valid (kind known, positive quantity outside adjustments, needed locations present).
WITH v AS (
  SELECT *, upper(trim(kind)) AS k FROM stock_moves WHERE order_id IS NOT NULL),
ok AS (
  SELECT * FROM v WHERE quantity IS NOT NULL AND (
       (k IN ('ENTRADA', 'DEVOLUCAO') AND quantity > 0 AND to_location IS NOT NULL)
    OR (k IN ('SAIDA', 'VENDA') AND quantity > 0 AND from_location IS NOT NULL)
    OR (k = 'TRANSFERENCIA' AND quantity > 0 AND from_location IS NOT NULL AND to_location IS NOT NULL)
    OR (k = 'AJUSTE' AND ((quantity > 0 AND to_location IS NOT NULL) OR (quantity < 0 AND from_location IS NOT NULL)))))
SELECT order_id, count(*) AS n_lines,
       CAST(sum(CASE WHEN k = 'VENDA' THEN quantity WHEN k = 'DEVOLUCAO' THEN -quantity ELSE 0 END) AS BIGINT) AS total_quantity,
       coalesce(list_sort(list_distinct(list(nullif(trim(lot), '')) FILTER (WHERE nullif(trim(lot), '') IS NOT NULL))), []) AS lots,
       coalesce(list_sort(list_distinct(list(nullif(trim(serial), '')) FILTER (WHERE nullif(trim(serial), '') IS NOT NULL))), []) AS serials,
       min(moved_at) AS first_moved_at
FROM ok GROUP BY order_id
