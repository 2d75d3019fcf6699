-- Accounting export: all statuses since local (UTC-7) midnight a day before the newest order.
WITH params AS (SELECT max(created_at::TIMESTAMPTZ) AS as_of FROM store_orders),
bounds AS (
  SELECT as_of, timezone('UTC', date_trunc('day', timezone('UTC', as_of) - INTERVAL 7 HOUR - INTERVAL 1 DAY) + INTERVAL 7 HOUR) AS start_at
  FROM params
), cur AS (
  SELECT s.* FROM store_orders s, params p WHERE s.landed_at <= p.as_of
  QUALIFY row_number() OVER (PARTITION BY s.id ORDER BY s.landed_at DESC) = 1
), picked AS (
  SELECT c.* FROM cur c, bounds b WHERE c.created_at::TIMESTAMPTZ > b.start_at
), lines AS (
  SELECT picked.*, unnest(line_items) AS li, generate_subscripts(line_items, 1) - 1 AS line_pos FROM picked
)
SELECT id AS order_id, CAST(line_pos AS INTEGER) AS line_pos, replace(name, '#', '') AS order_number,
       CAST(substr(created_at, 1, 10) AS DATE) AS order_date, financial_status, fulfillment_status,
       CASE WHEN line_pos = 0 THEN currency ELSE '' END AS currency,
       CASE WHEN line_pos = 0 THEN subtotal_price END AS subtotal_price,
       CASE WHEN line_pos = 0 THEN total_discounts END AS total_discounts,
       CASE WHEN line_pos = 0 THEN total_tax END AS total_tax,
       CASE WHEN line_pos = 0 THEN total_shipping_price END AS total_shipping_charged,
       CASE WHEN line_pos = 0 THEN CAST(coalesce(list_sum(flatten(list_transform(shipping_lines, lambda s: list_transform(coalesce(s.taxes, []), lambda x: coalesce(x, 0))))), 0) AS DECIMAL(18,2)) END AS total_shipping_tax,
       CAST(NULL AS DECIMAL(18,2)) AS total_vat_amount, CAST(NULL AS DECIMAL(18,2)) AS vat_rate,
       CASE WHEN li.variant IS NULL THEN 'Unavailable' ELSE li.variant.barcode END AS sku,
       li.quantity AS quantity, li.unit_price AS line_item_price,
       CAST(coalesce(list_sum(list_transform(li.tax_lines, lambda t: coalesce(t.price, 0))), 0) AS DECIMAL(18,2)) AS line_item_tax,
       CAST(coalesce(list_sum(list_transform(li.discounts, lambda d: coalesce(d, 0))), 0) AS DECIMAL(18,2)) AS discount_allocations,
       CAST(coalesce(list_sum(list_transform(li.duties, lambda d: coalesce(d, 0))), 0) AS DECIMAL(18,2)) AS duties
FROM lines
