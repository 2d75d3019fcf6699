-- Last week's paid, not-downloaded REST orders: line rows and a header row each.
WITH params AS (SELECT max(created_at::TIMESTAMPTZ) AS as_of FROM rest_orders),
cur AS (
  SELECT r.* FROM rest_orders r, params p WHERE r.landed_at <= p.as_of
  QUALIFY row_number() OVER (PARTITION BY r.id ORDER BY r.landed_at DESC) = 1
), cat AS (
  SELECT DISTINCT * FROM variants
), bare AS (
  SELECT split_part(variant_id, '/', -1) AS vid, barcode FROM cat WHERE variant_id LIKE '%/%'
  QUALIFY row_number() OVER (PARTITION BY split_part(variant_id, '/', -1) ORDER BY product_id, variant_id) = 1
), picked AS (
  SELECT c.* FROM cur c, params p
  WHERE c.created_at::TIMESTAMPTZ > p.as_of - INTERVAL 7 DAY
    AND c.financial_status = 'paid'
    AND NOT contains(coalesce(c.tags_text, ''), 'Downloaded')
), lines AS (
  SELECT id, unnest(line_items) AS li, generate_subscripts(line_items, 1) - 1 AS pos FROM picked
)
SELECT l.id AS order_id, NULL::VARCHAR AS name, 'line' AS row_kind, NULL::VARCHAR AS financial_status,
       NULL::VARCHAR AS fulfillment_status, NULL::VARCHAR AS created_at, NULL::VARCHAR AS tags_text,
       CAST(l.pos AS INTEGER) AS line_pos, l.li.variant_id AS variant_id, b.barcode AS barcode,
       l.li.sku AS sku, l.li.quantity AS quantity, l.li.unit_price AS unit_price
FROM lines l LEFT JOIN bare b ON l.li.variant_id = b.vid
UNION ALL
SELECT id, name, 'order', financial_status, fulfillment_status, created_at, tags_text,
       NULL, NULL, NULL, NULL, NULL, NULL
FROM picked
