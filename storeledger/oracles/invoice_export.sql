-- Flagship invoicing export as a backfill: as of the newest landing, with no look-back bound.
WITH params AS (
  SELECT max(landed_at) AS as_of,
         CAST(timezone('UTC', max(landed_at)) AS DATE) AS run_date
  FROM store_orders
), cur AS (
  SELECT s.* FROM store_orders s, params p WHERE s.landed_at <= p.as_of
  QUALIFY row_number() OVER (PARTITION BY s.id ORDER BY s.landed_at DESC) = 1
), holidays AS (
  SELECT DISTINCT try_strptime(regexp_replace(line, '^\s+|\s+$', '', 'g'), '%Y-%m-%d')::DATE AS day
  FROM control_lists WHERE list_name = 'holidays'
), picked AS (
  SELECT c.* FROM cur c, params p
  WHERE c.financial_status = 'PAID' AND c.fulfillment_status = 'UNFULFILLED'
    AND NOT coalesce(list_bool_or(list_transform(c.tags, lambda t: starts_with(t, 'reship'))), false)
    AND NOT coalesce(list_contains(c.tags, 'Invoicing'), false)
    AND p.run_date NOT IN (SELECT day FROM holidays WHERE day IS NOT NULL)
), lines AS (
  SELECT picked.*, li, row_number() OVER (PARTITION BY id ORDER BY pos) - 1 AS line_pos
  FROM (SELECT picked.*, unnest(line_items) AS li, generate_subscripts(line_items, 1) AS pos FROM picked) picked
  WHERE coalesce(li.current_quantity, 0) > 0
), totals AS (
  SELECT id,
    CAST(sum(li.unit_price * li.current_quantity - coalesce(list_sum(list_transform(li.discounts, lambda d: coalesce(d, 0))), 0)) AS DECIMAL(18,2)) AS subtotal,
    CAST(sum(coalesce(list_sum(list_transform(li.discounts, lambda d: coalesce(d, 0))), 0)) AS DECIMAL(18,2)) AS discounts,
    CAST(sum(coalesce(list_sum(list_transform(li.tax_lines, lambda t: coalesce(t.price, 0))), 0)) AS DECIMAL(18,2)) AS line_tax
  FROM lines GROUP BY id
), hdr AS (
  SELECT id,
    CAST(coalesce(list_sum(flatten(list_transform(shipping_lines, lambda s: list_transform(coalesce(s.taxes, []), lambda x: coalesce(x, 0))))), 0) AS DECIMAL(18,2)) AS ship_tax,
    CAST(coalesce(list_sum(flatten(list_transform(shipping_lines, lambda s: list_transform(coalesce(s.discounts, []), lambda x: coalesce(x, 0))))), 0) AS DECIMAL(18,2)) AS ship_disc,
    CAST(coalesce(list_sum(flatten(list_transform(list_filter(transactions, lambda t: t.status = 'SUCCESS'), lambda t: list_transform(coalesce(t.fees, []), lambda x: coalesce(x, 0))))), 0) AS DECIMAL(18,2)) AS fee
  FROM picked
)
SELECT l.id AS order_id, CAST(l.line_pos AS INTEGER) AS line_pos, replace(l.name, '#', '') AS order_number,
       CAST(substr(l.created_at, 1, 10) AS DATE) AS order_date, l.financial_status, l.fulfillment_status,
       CASE WHEN l.line_pos = 0 THEN l.currency ELSE '' END AS currency,
       CASE WHEN l.line_pos = 0 THEN t.subtotal ELSE 0 END AS subtotal_price,
       CASE WHEN l.line_pos = 0 THEN t.discounts ELSE 0 END AS total_merchandise_discounts,
       CASE WHEN l.line_pos = 0 THEN CAST(t.line_tax + h.ship_tax AS DECIMAL(18,2)) ELSE 0 END AS total_tax,
       CASE WHEN l.line_pos = 0 THEN l.total_shipping_price ELSE 0 END AS total_shipping_charged,
       CASE WHEN l.line_pos = 0 THEN h.ship_disc ELSE 0 END AS total_shipping_discounts,
       CASE WHEN l.line_pos = 0 THEN h.ship_tax ELSE 0 END AS total_shipping_tax,
       CAST(0 AS DECIMAL(18,2)) AS total_vat_amount, CAST(0 AS DECIMAL(18,2)) AS vat_rate,
       CASE WHEN l.li.variant IS NULL THEN 'Unavailable' ELSE l.li.variant.barcode END AS sku,
       l.li.current_quantity AS quantity, l.li.unit_price AS line_item_price,
       CAST(coalesce(list_sum(list_transform(l.li.tax_lines, lambda t: coalesce(t.price, 0))), 0) AS DECIMAL(18,2)) AS line_item_tax,
       CAST(coalesce(list_sum(list_transform(l.li.discounts, lambda d: coalesce(d, 0))), 0) AS DECIMAL(18,2)) AS discount_allocations,
       CAST(coalesce(list_sum(list_transform(l.li.duties, lambda d: coalesce(d, 0))), 0) AS DECIMAL(18,2)) AS duties,
       CASE WHEN l.line_pos = 0 THEN h.fee ELSE 0 END AS transaction_fee
FROM lines l JOIN totals t ON t.id = l.id JOIN hdr h ON h.id = l.id
