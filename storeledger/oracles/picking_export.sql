-- Picking list: lines of paid, unfulfilled, uncancelled REST orders of the last two days.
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
  WHERE c.created_at::TIMESTAMPTZ > p.as_of - INTERVAL 2 DAY
    AND c.cancelled_at IS NULL
    AND lower(coalesce(c.financial_status, '')) IN ('', 'paid')
    AND lower(coalesce(c.fulfillment_status, '')) IN ('', 'unfulfilled')
    AND NOT contains(coalesce(c.tags_text, ''), 'Picking')
), lines AS (
  SELECT order_number, created_at, unnest(line_items) AS li FROM picked
)
SELECT CAST(l.order_number AS VARCHAR) AS order_number,
       CASE WHEN b.vid IS NULL THEN 'Unavailable' ELSE coalesce(b.barcode, '') END AS sku,
       l.li.quantity AS quantity, CAST(substr(l.created_at, 1, 10) AS DATE) AS order_date
FROM lines l LEFT JOIN bare b ON l.li.variant_id = b.vid
