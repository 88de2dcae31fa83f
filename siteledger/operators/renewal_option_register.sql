-- The renewal register after three runs by brute force: eligible items of every run date at once.
WITH runs AS (SELECT unnest([DATE '2026-04-01', DATE '2026-07-01', DATE '2026-10-01']) AS run),
eligible AS (
  SELECT DISTINCT r.run, i.item_id, i.contract_id, i.start_date, i.site_id, upper(trim(i.face)) AS face, i.end_date, i.seller_id, i.brand
  FROM runs r JOIN bookings b ON b.start_date <= r.run AND b.end_date >= r.run JOIN contract_items i ON i.item_id = b.origin_item_id
  WHERE upper(trim(b.origin)) = 'CONTRATO' AND upper(trim(b.status)) = 'ATIVA' AND upper(trim(i.status)) = 'A'
    AND b.end_date >= b.start_date + INTERVAL 6 MONTH - INTERVAL 1 DAY),
lines AS (
  SELECT contract_id, start_date, site_id, face, min(run) AS first_run, max(run) AS last_run FROM eligible GROUP BY ALL),
headers AS (
  SELECT contract_id, seller_id, brand FROM eligible
  QUALIFY row_number() OVER (PARTITION BY contract_id ORDER BY run DESC, seller_id IS NULL, item_id DESC) = 1)
SELECT l.contract_id, l.start_date, l.site_id, l.face,
       (SELECT max(e.end_date) FROM eligible e WHERE e.run = l.last_run AND e.contract_id = l.contract_id AND e.start_date = l.start_date
          AND e.site_id = l.site_id AND e.face = l.face) AS end_date,
       l.first_run, l.last_run, l.last_run = DATE '2026-10-01' AS active, h.seller_id, h.brand
FROM lines l JOIN headers h USING (contract_id)
