-- REST orders in the common order header form, one current row per order.
WITH cur AS (
  SELECT * FROM rest_orders
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at DESC) = 1
)
SELECT 'gid://store/Order/' || id AS id, order_number, name,
       list_filter(list_transform(string_split(coalesce(tags_text, ''), ','),
                                  lambda p: regexp_replace(p, '^\s+|\s+$', '', 'g')), lambda p: p <> '') AS tags,
       created_at, cancelled_at,
       CASE WHEN coalesce(financial_status, '') = '' THEN NULL ELSE upper(financial_status) END AS financial_status,
       CASE WHEN coalesce(fulfillment_status, '') = '' THEN 'UNFULFILLED' ELSE upper(fulfillment_status) END AS fulfillment_status,
       currency, subtotal_price, total_discounts, total_tax, total_shipping_price,
       CAST(coalesce(len(line_items), 0) AS INTEGER) AS line_count
FROM cur
