-- Units sold on current orders and units refunded per trimmed barcode.
WITH cur AS (
  SELECT * FROM store_orders
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at DESC) = 1
), sold AS (
  SELECT regexp_replace(li.variant.barcode, '^\s+|\s+$', '', 'g') AS barcode, CAST(sum(li.quantity) AS BIGINT) AS units_sold
  FROM (SELECT unnest(line_items) AS li FROM cur)
  WHERE coalesce(regexp_replace(li.variant.barcode, '^\s+|\s+$', '', 'g'), '') <> ''
  GROUP BY 1
), refs AS (
  SELECT unnest(flatten(list_transform(returns, lambda r: coalesce(r.refunds, [])))) AS r FROM refund_docs
  UNION ALL
  SELECT unnest(refunds) AS r FROM refund_docs
), one_each AS (
  SELECT r.id AS rid, any_value(r.lines) AS lines FROM refs GROUP BY r.id
), refunded AS (
  SELECT regexp_replace(l.variant.barcode, '^\s+|\s+$', '', 'g') AS barcode, CAST(sum(l.quantity) AS BIGINT) AS units_refunded
  FROM (SELECT unnest(lines) AS l FROM one_each)
  WHERE coalesce(regexp_replace(l.variant.barcode, '^\s+|\s+$', '', 'g'), '') <> ''
  GROUP BY 1
)
SELECT s.barcode, s.units_sold, coalesce(r.units_refunded, 0) AS units_refunded,
       CAST(coalesce(r.units_refunded, 0) AS DOUBLE) / s.units_sold AS refund_rate
FROM sold s LEFT JOIN refunded r ON r.barcode = s.barcode
WHERE s.units_sold > 0
