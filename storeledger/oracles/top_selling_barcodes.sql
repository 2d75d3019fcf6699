-- The twenty barcodes with the most units on active lines of current orders.
WITH cur AS (
  SELECT * FROM store_orders
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at DESC) = 1
), lines AS (
  SELECT id, unnest(line_items) AS li FROM cur
), agg AS (
  SELECT regexp_replace(li.variant.barcode, '^\s+|\s+$', '', 'g') AS barcode,
         CAST(sum(li.current_quantity) AS BIGINT) AS units, count(DISTINCT id) AS orders
  FROM lines
  WHERE coalesce(li.current_quantity, 0) > 0
    AND coalesce(regexp_replace(li.variant.barcode, '^\s+|\s+$', '', 'g'), '') <> ''
  GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY units DESC, barcode ASC) AS INTEGER) AS rank, barcode, units, orders
FROM agg
QUALIFY rank <= 20
