-- Renewal eligibility as of 2026-10-01 per contract item referenced by an active occupation.
WITH o AS (
  SELECT b.booking_id, b.origin_item_id AS item_id, b.start_date, b.end_date, i.contract_id,
         coalesce(b.start_date <= DATE '2026-10-01' AND b.end_date >= DATE '2026-10-01'
                  AND b.end_date >= CAST(b.start_date + INTERVAL 6 MONTH AS DATE) - 1
                  AND upper(trim(i.status)) = 'A', false) AS ok
  FROM bookings b JOIN contract_items i ON i.item_id = b.origin_item_id
  WHERE upper(trim(b.origin)) = 'CONTRATO' AND upper(trim(b.status)) = 'ATIVA' AND b.origin_item_id IS NOT NULL)
SELECT item_id, contract_id, bool_or(ok) AS eligible,
       (SELECT x.booking_id FROM o x WHERE x.item_id = o.item_id AND x.ok ORDER BY x.end_date DESC, x.booking_id DESC LIMIT 1) AS booking_id
FROM o GROUP BY item_id, contract_id
