-- REST accounting export of the last three days with VAT from tax lines titled VAT.
WITH params AS (SELECT max(created_at::TIMESTAMPTZ) AS as_of FROM rest_orders),
cur AS (
  SELECT r.* FROM rest_orders r, params p WHERE r.landed_at <= p.as_of
  QUALIFY row_number() OVER (PARTITION BY r.id ORDER BY r.landed_at DESC) = 1
), cat AS (SELECT DISTINCT * FROM variants), bare AS (
  SELECT split_part(variant_id, '/', -1) AS vid, barcode FROM cat WHERE variant_id LIKE '%/%'
  QUALIFY row_number() OVER (PARTITION BY split_part(variant_id, '/', -1) ORDER BY product_id, variant_id) = 1
), picked AS (
  SELECT c.* FROM cur c, params p
  WHERE c.created_at::TIMESTAMPTZ > p.as_of - INTERVAL 3 DAY
    AND c.cancelled_at IS NULL
    AND lower(coalesce(c.financial_status, '')) IN ('', 'paid')
    AND lower(coalesce(c.fulfillment_status, '')) IN ('', 'fulfilled')
    AND NOT contains(coalesce(c.tags_text, ''), 'Accounting')
), lines AS (
  SELECT picked.*, unnest(line_items) AS li, generate_subscripts(line_items, 1) - 1 AS line_pos FROM picked
), v AS (
  SELECT lines.*, list_filter(coalesce(li.tax_lines, []), lambda t: lower(t.title) = 'vat') AS vat FROM lines
)
SELECT v.id AS order_id, CAST(v.line_pos AS INTEGER) AS line_pos, CAST(v.order_number AS VARCHAR) AS order_number,
       CAST(substr(v.created_at, 1, 10) AS DATE) AS order_date, v.financial_status, v.fulfillment_status,
       CASE WHEN v.line_pos = 0 THEN v.currency END AS currency,
       CASE WHEN v.line_pos = 0 THEN v.subtotal_price END AS subtotal_price,
       CASE WHEN v.line_pos = 0 THEN v.total_discounts END AS total_discounts,
       CASE WHEN v.line_pos = 0 THEN v.total_tax END AS total_tax,
       CASE WHEN v.line_pos = 0 THEN CAST(coalesce(list_sum(list_transform(v.shipping_lines, lambda s: coalesce(s.price, 0))), 0) AS DECIMAL(18,2)) END AS total_shipping_charged,
       CASE WHEN v.line_pos = 0 THEN CAST(coalesce(list_sum(flatten(list_transform(v.shipping_lines, lambda s: list_transform(coalesce(s.taxes, []), lambda x: coalesce(x, 0))))), 0) AS DECIMAL(18,2)) END AS total_shipping_tax,
       CASE WHEN v.line_pos = 0 THEN CAST(coalesce(list_sum(list_transform(v.vat, lambda t: coalesce(t.price, 0))), 0) AS DECIMAL(18,2)) END AS total_vat_amount,
       CASE WHEN v.line_pos = 0 THEN CAST(coalesce(v.vat[-1].rate, 0) AS DECIMAL(9,6)) END AS vat_rate,
       CASE WHEN b.vid IS NULL THEN 'Unavailable' ELSE coalesce(b.barcode, '') END AS sku,
       v.li.quantity AS quantity, v.li.unit_price AS line_item_price,
       CAST(coalesce(list_sum(list_transform(v.li.tax_lines, lambda t: coalesce(t.price, 0))), 0) AS DECIMAL(18,2)) AS line_item_tax,
       CAST(coalesce(list_sum(list_transform(v.li.discounts, lambda d: coalesce(d, 0))), 0) AS DECIMAL(18,2)) AS discount_allocations,
       CAST(coalesce(list_sum(list_transform(v.li.duties, lambda d: coalesce(d, 0))), 0) AS DECIMAL(18,2)) AS duties
FROM v LEFT JOIN bare b ON v.li.variant_id = b.vid
