-- Current orders whose header subtotal or tax disagree with their lines and shipping.
WITH cur AS (
  SELECT * FROM store_orders
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at DESC) = 1
), sums AS (
  SELECT id, name, subtotal_price, total_tax,
    CAST(coalesce(list_sum(list_transform(line_items, lambda li:
        li.unit_price * li.quantity - coalesce(list_sum(list_transform(li.discounts, lambda d: coalesce(d, 0))), 0))), 0) AS DECIMAL(18,2)) AS lines_subtotal,
    CAST(coalesce(list_sum(list_transform(line_items, lambda li:
        coalesce(list_sum(list_transform(li.tax_lines, lambda t: coalesce(t.price, 0))), 0))), 0)
      + coalesce(list_sum(list_transform(shipping_lines, lambda s:
        coalesce(list_sum(list_transform(s.taxes, lambda x: coalesce(x, 0))), 0))), 0) AS DECIMAL(18,2)) AS lines_tax
  FROM cur
)
SELECT id AS order_id, name, subtotal_price AS header_subtotal, lines_subtotal,
       total_tax AS header_tax, lines_tax
FROM sums
WHERE lines_subtotal IS DISTINCT FROM subtotal_price OR lines_tax IS DISTINCT FROM total_tax
