-- Probes of the newest drop looked up exactly in catalog order.
WITH d AS (
  SELECT * FROM stock_feed WHERE file_time = (SELECT max(file_time) FROM stock_feed)
), probes AS (
  SELECT DISTINCT regexp_replace(split_part(line, ',', 1), '^\s+|\s+$', '', 'g') AS barcode
  FROM d WHERE line <> ''
), cat AS (SELECT DISTINCT * FROM variants), firsts AS (
  SELECT barcode, product_id, variant_id FROM cat WHERE barcode IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY barcode ORDER BY product_id, variant_id) = 1
)
SELECT p.barcode, f.variant_id IS NOT NULL AS found, f.product_id, f.variant_id
FROM probes p LEFT JOIN firsts f ON p.barcode = f.barcode
