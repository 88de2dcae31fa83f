-- Site, contract and seller of every workbook row by brute force: each row orders all its candidates.
WITH raw AS (
  SELECT row_number() OVER () AS n, file_name, sheet_row, site_code, face, contract_no, tax_id FROM contract_rows),
rows AS (
  SELECT n, file_name, sheet_row,
         trim(translate(site_code, chr(160) || chr(8203) || chr(8204) || chr(8205) || chr(65279), ' '), E' \t\n\r\v\f') AS code,
         upper(trim(translate(face, chr(160) || chr(8203) || chr(8204) || chr(8205) || chr(65279), ' '), E' \t\n\r\v\f')) AS face,
         upper(trim(translate(contract_no, chr(160) || chr(8203) || chr(8204) || chr(8205) || chr(65279), ' '), E' \t\n\r\v\f')) AS contract,
         regexp_replace(regexp_replace(trim(translate(tax_id, chr(160) || chr(8203) || chr(8204) || chr(8205) || chr(65279), ' '), E' \t\n\r\v\f'),
                        '\.0$', ''), '[^0-9]', '', 'g') AS tax
  FROM raw),
site AS (
  SELECT r.n, p.site_id, list_contains(list_transform(p.faces, lambda f: upper(trim(f))), r.face) AS known
  FROM rows r JOIN panels p ON TRY_CAST(r.code AS BIGINT) = TRY_CAST(trim(p.site_code) AS BIGINT)
  QUALIFY row_number() OVER (PARTITION BY r.n ORDER BY p.site_id DESC) = 1),
item AS (
  SELECT r.n, i.contract_id, i.seller_id
  FROM rows r JOIN contract_items i ON r.contract <> '' AND upper(trim(i.contract_no)) = r.contract
  QUALIFY row_number() OVER (PARTITION BY r.n ORDER BY
    CASE WHEN r.tax <> '' AND regexp_replace(i.company_tax_id, '[^0-9]', '', 'g') = r.tax THEN 0 ELSE 1 END,
    i.updated_at DESC, i.item_id DESC) = 1)
SELECT r.file_name, r.sheet_row, s.site_id, coalesce(s.known, false) AS face_known, i.contract_id, i.seller_id
FROM rows r LEFT JOIN site s USING (n) LEFT JOIN item i USING (n)
