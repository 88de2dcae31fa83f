-- Facet values of four item columns, dropping columns with more than 80 distinct values.
WITH v AS (
  SELECT DISTINCT column_name, value FROM (
    SELECT 'status' AS column_name, trim(CAST(status AS VARCHAR)) AS value FROM contract_items
    UNION ALL SELECT 'quota', trim(CAST(quota AS VARCHAR)) FROM contract_items
    UNION ALL SELECT 'seller_id', trim(CAST(seller_id AS VARCHAR)) FROM contract_items
    UNION ALL SELECT 'brand', trim(CAST(brand AS VARCHAR)) FROM contract_items)
  WHERE value IS NOT NULL AND value <> ''),
c AS (SELECT *, count(*) OVER (PARTITION BY column_name) AS n FROM v)
SELECT column_name, value, CAST(row_number() OVER (PARTITION BY column_name ORDER BY value COLLATE C) AS INTEGER) AS position
FROM c WHERE n <= 80
