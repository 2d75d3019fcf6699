-- Paid, unfulfilled, untagged orders created at or before the look-back start.
WITH params AS (SELECT max(created_at::TIMESTAMPTZ) AS as_of FROM store_orders),
cur AS (
  SELECT s.* FROM store_orders s, params p WHERE s.landed_at <= p.as_of
  QUALIFY row_number() OVER (PARTITION BY s.id ORDER BY s.landed_at DESC) = 1
)
SELECT c.id AS order_id, c.name, c.created_at,
       CAST(floor((epoch_us(p.as_of) - epoch_us(c.created_at::TIMESTAMPTZ)) / 86400000000) AS INTEGER) AS days_old
FROM cur c, params p
WHERE c.financial_status = 'PAID' AND c.fulfillment_status = 'UNFULFILLED'
  AND NOT coalesce(list_bool_or(list_transform(c.tags, lambda t: starts_with(t, 'reship'))), false)
  AND NOT coalesce(list_contains(c.tags, 'Invoicing'), false)
  AND c.created_at::TIMESTAMPTZ <= p.as_of - INTERVAL 6 DAY
