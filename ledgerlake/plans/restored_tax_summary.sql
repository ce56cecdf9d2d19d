-- Tax per invoice of restored databases, for invoices created on days from :start to before :end.
-- An order's taxes are added up once; each of its invoices then shows them whole.
WITH kinds AS (
  SELECT database, id, collate(tax_type, 'UNICODE_CI_AI') AS tax_type FROM {tbl_tax_region}
), charged AS (
  SELECT part.database, part.order_id, kinds.tax_type, ROUND(CAST(line.price AS DECIMAL(20, 0)) * 0.0001BD, 2) AS tax
  FROM {tbl_part_tax_price} line
  JOIN {tbl_part} part ON part.database = line.database AND part.id = line.part_id AND collate(part.status, 'UNICODE_CI_AI') = 'ACTIVE'
  JOIN kinds ON kinds.database = line.database AND kinds.id = line.tax_region_id
), by_kind AS (
  -- One row for each kind of tax of an order; a kind without any price stays NULL.
  SELECT database, order_id, tax_type, SUM(tax) AS tax FROM charged GROUP BY database, order_id, tax_type
), order_taxes AS (
  SELECT database, order_id, SUM(IF(coalesce(tax_type = 'CAGST', FALSE), tax, 0)) AS gst, SUM(IF(coalesce(tax_type = 'CAPST', FALSE), tax, 0)) AS pst
  FROM by_kind GROUP BY database, order_id
)
SELECT bill.database, bill.search_serial AS invoice, bill.created_date AS invoice_date, sale.search_serial AS order_id,
       CAST(ROUND(CAST(MAX(bill.amount) AS DECIMAL(20, 0)) * 0.0001BD, 2) AS DECIMAL(38, 2)) AS subtotal,
       CAST(SUM(tax.gst) AS DECIMAL(38, 2)) AS total_gst,
       CAST(SUM(tax.pst) AS DECIMAL(38, 2)) AS total_pst,
       CAST(ROUND(CAST(MAX(bill.qb_amount) AS DECIMAL(20, 0)) * 0.01BD, 2) AS DECIMAL(38, 2)) AS total_amount
FROM {tbl_customer_invoice} bill
JOIN {tbl_order} sale ON sale.database = bill.database AND sale.id = bill.order_id
JOIN order_taxes tax ON tax.database = sale.database AND tax.order_id = sale.id
WHERE bill.created_date >= CAST(CAST(:start AS DATE) AS TIMESTAMP_NTZ)
  AND bill.created_date < CAST(CAST(:end AS DATE) AS TIMESTAMP_NTZ)
  AND collate(bill.status, 'UNICODE_CI_AI') <> 'ABORTED'
GROUP BY bill.database, bill.search_serial, bill.created_date, sale.search_serial
