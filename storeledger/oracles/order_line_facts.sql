-- One row per line item of each current order with its tax, discount and duty sums.
WITH cur AS (
  SELECT * FROM store_orders
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at DESC) = 1
), lines AS (
  SELECT id, name, unnest(line_items) AS li, generate_subscripts(line_items, 1) - 1 AS pos FROM cur
)
SELECT id AS order_id, name, CAST(pos AS INTEGER) AS line_pos,
       li.variant_id, li.variant.barcode AS barcode, li.sku, li.quantity, li.current_quantity,
       li.unit_price,
       CAST(coalesce(list_sum(list_transform(li.tax_lines, lambda t: coalesce(t.price, 0))), 0) AS DECIMAL(18,2)) AS line_tax,
       CAST(coalesce(list_sum(list_transform(li.discounts, lambda d: coalesce(d, 0))), 0) AS DECIMAL(18,2)) AS line_discount,
       CAST(coalesce(list_sum(list_transform(li.duties, lambda d: coalesce(d, 0))), 0) AS DECIMAL(18,2)) AS line_duties,
       coalesce(li.current_quantity, 0) > 0 AS active
FROM lines
