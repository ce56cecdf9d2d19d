-- Per-invoice tax summary for invoices created on days in ['{{replace1}}', '{{replace2}}').
-- Reads customer_invoices, sale_orders, order_parts, part_tax_prices and tax_regions from the
-- current database. {{condition}} narrows the kept invoices (a trusted SQL fragment; TRUE when
-- the caller gives none). Line taxes are summed per order before the join with the order's
-- invoices, since every invoice of an order shows the order's whole tax.
WITH latest_versions AS (
  -- The latest version time of every invoice: two columns, combined before the shuffle.
  SELECT id, MAX(updated_at) AS latest_at FROM customer_invoices GROUP BY id
),
current_in_period AS (
  -- Versions created in the period that are their invoice's latest; exact copies ranked.
  SELECT p.*, row_number() OVER (PARTITION BY p.id ORDER BY p.updated_at DESC) AS copy_rank
  FROM customer_invoices p
  LEFT SEMI JOIN latest_versions l ON p.id = l.id AND p.updated_at = l.latest_at
  WHERE p.created_date >= CAST(CAST('{{replace1}}' AS DATE) AS TIMESTAMP_NTZ)
    AND p.created_date < CAST(CAST('{{replace2}}' AS DATE) AS TIMESTAMP_NTZ)
),
kept_invoices AS (
  SELECT * FROM current_in_period
  WHERE copy_rank = 1
    AND collate(status, 'UNICODE_CI_AI') <> 'ABORTED'
    AND ({{condition}})
),
tax_kinds AS (
  SELECT id AS region, collate(tax_type, 'UNICODE_CI_AI') AS kind FROM tax_regions
),
wanted_parts AS (
  -- Active parts of the kept invoices' orders, so that other orders' tax lines drop early.
  SELECT id AS part, order_id
  FROM order_parts LEFT SEMI JOIN kept_invoices USING (order_id)
  WHERE collate(order_parts.status, 'UNICODE_CI_AI') = 'ACTIVE'
),
charged AS (
  SELECT order_id, coalesce(kind = 'CAGST', FALSE) AS is_gst, coalesce(kind = 'CAPST', FALSE) AS is_pst,
         ROUND(CAST(price AS DECIMAL(20, 0)) * 0.0001BD, 2) AS tax
  FROM part_tax_prices
  JOIN wanted_parts ON part = part_id
  JOIN tax_kinds ON region = tax_region_id
),
order_tax AS (
  SELECT order_id, SUM(IF(is_gst, tax, 0)) AS gst, SUM(IF(is_pst, tax, 0)) AS pst FROM charged GROUP BY order_id
),
billed AS (
  -- Each kept invoice in currency units, with its order's serial and taxes.
  SELECT k.tenant, k.search_serial AS invoice, k.created_date AS invoice_date, sale_orders.search_serial AS order_serial,
         ROUND(CAST(k.amount AS DECIMAL(20, 0)) * 0.0001BD, 2) AS net, ROUND(CAST(k.qb_amount AS DECIMAL(20, 0)) * 0.01BD, 2) AS booked, gst, pst
  FROM kept_invoices k
  JOIN order_tax USING (order_id)
  JOIN sale_orders ON sale_orders.id = order_id
)
FROM billed
|> AGGREGATE CAST(MAX(net) AS DECIMAL(38, 2)) AS subtotal, CAST(SUM(gst) AS DECIMAL(38, 2)) AS total_gst,
             CAST(SUM(pst) AS DECIMAL(38, 2)) AS total_pst, CAST(MAX(booked) AS DECIMAL(38, 2)) AS total_amount
   GROUP BY tenant, invoice, invoice_date, order_serial AS order_id
|> ORDER BY invoice, tenant, order_id, invoice_date
