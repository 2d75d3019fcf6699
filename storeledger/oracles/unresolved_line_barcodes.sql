-- Per order date, active lines without a usable barcode, split by cause.
WITH cur AS (
  SELECT * FROM store_orders
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at DESC) = 1
), lines AS (
  SELECT CAST(substr(created_at, 1, 10) AS DATE) AS order_date, unnest(line_items) AS li FROM cur
)
SELECT order_date, count(*) AS active_lines,
       count(*) FILTER (WHERE li.variant IS NULL) AS unavailable_lines,
       count(*) FILTER (WHERE li.variant IS NOT NULL
                          AND coalesce(regexp_replace(li.variant.barcode, '^\s+|\s+$', '', 'g'), '') = '') AS blank_barcode_lines
FROM lines
WHERE coalesce(li.current_quantity, 0) > 0
GROUP BY order_date
