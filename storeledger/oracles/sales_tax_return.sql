-- Taxable amount and tax by month, currency, kind, tax title and rate, less refunds.
WITH o AS (
  SELECT * FROM (SELECT * FROM store_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at DESC) = 1)
  WHERE financial_status IN ('PAID', 'PARTIALLY_REFUNDED', 'REFUNDED')
), lines AS (
  SELECT created_at, currency, unnest(line_items) AS li FROM o
), taxes AS (
  SELECT created_at, currency, li, unnest(li.tax_lines) AS t FROM lines
), ship AS (
  SELECT created_at, currency, unnest(shipping_lines) AS s FROM o
), listed AS (
  SELECT order_id, unnest(refunds) AS r FROM refund_docs
  UNION ALL SELECT order_id, unnest(flatten(list_transform("returns", lambda x: x.refunds))) FROM refund_docs
), refunds AS (
  SELECT coalesce(r.created_at, created_at) AS day, currency, r
  FROM (SELECT * FROM listed QUALIFY row_number() OVER (PARTITION BY r.id) = 1) JOIN o ON o.id = order_id
), parts AS (
  SELECT day, currency, l.subtotal, l.tax FROM (SELECT day, currency, unnest(r.lines) AS l FROM refunds)
  UNION ALL SELECT day, currency, s.subtotal, s.tax FROM (SELECT day, currency, unnest(r.shipping) AS s FROM refunds)
), entries AS (
  SELECT created_at AS day, currency, 'line' AS kind,
         coalesce(upper(regexp_replace(t.title, '^\s+|\s+$', '', 'g')), '') AS title, t.rate AS rate,
         coalesce(li.unit_price, 0) * coalesce(li.quantity, 0) - coalesce(list_sum(li.discounts), 0) AS taxable, coalesce(t.price, 0) AS tax
  FROM taxes
  UNION ALL
  SELECT created_at, currency, 'shipping', '', NULL, coalesce(s.price, 0) - coalesce(list_sum(s.discounts), 0), coalesce(list_sum(s.taxes), 0)
  FROM ship WHERE len(s.taxes) > 0
  UNION ALL SELECT day, currency, 'refund', '', NULL, -abs(coalesce(subtotal, 0)), -abs(coalesce(tax, 0)) FROM parts
)
SELECT substr(day, 1, 7) AS month, currency, kind, title, rate, sum(taxable) AS taxable, sum(tax) AS tax
FROM entries GROUP BY 1, 2, 3, 4, 5
