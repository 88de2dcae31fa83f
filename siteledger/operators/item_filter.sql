-- Items mentioning 'horizonte' in any text column, active, starting in 2025.
SELECT item_id, contract_no, brand, status, start_date FROM contract_items
WHERE (coalesce(lower(contract_no) LIKE '%horizonte%', false) OR coalesce(lower(face) LIKE '%horizonte%', false)
       OR coalesce(lower(status) LIKE '%horizonte%', false) OR coalesce(lower(brand) LIKE '%horizonte%', false)
       OR coalesce(lower(company_tax_id) LIKE '%horizonte%', false) OR coalesce(lower(sign_document_id) LIKE '%horizonte%', false))
  AND upper(trim(status)) = 'A' AND start_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
