-- Zero-stock settings for stale, non-whitelisted barcodes on their first catalog item.
WITH d AS (
  SELECT * FROM stock_feed WHERE file_time = (SELECT max(file_time) FROM stock_feed)
), fed AS (
  SELECT DISTINCT regexp_replace(split_part(line, ',', 1), '^\s+|\s+$', '', 'g') AS barcode FROM d WHERE line <> ''
), cat AS (SELECT DISTINCT * FROM variants), white AS (
  SELECT DISTINCT regexp_replace(line, '^\s+|\s+$', '', 'g') AS barcode FROM control_lists
  WHERE list_name = 'whitelist' AND regexp_replace(line, '^\s+|\s+$', '', 'g') <> ''
), stale AS (
  SELECT c.* FROM cat c
  WHERE c.barcode IS NOT NULL AND regexp_replace(c.barcode, '^\s+|\s+$', '', 'g') <> ''
    AND c.inventory_quantity > 0 AND c.available_for_sale
    AND c.barcode NOT IN (SELECT barcode FROM fed WHERE barcode IS NOT NULL)
), gone AS (
  SELECT DISTINCT barcode FROM stale WHERE barcode NOT IN (SELECT barcode FROM white)
), firsts AS (
  SELECT barcode, inventory_item_id, inventory_quantity FROM cat
  QUALIFY row_number() OVER (PARTITION BY barcode ORDER BY product_id, variant_id) = 1
), loc AS (
  SELECT regexp_replace(line, '^\s+|\s+$', '', 'g') AS location_id FROM control_lists
  WHERE list_name = 'locations' AND regexp_replace(line, '^\s+|\s+$', '', 'g') <> ''
  ORDER BY line_no LIMIT 1
)
SELECT f.inventory_item_id, (SELECT location_id FROM loc) AS location_id, g.barcode, 0 AS quantity,
       f.inventory_quantity AS previous_quantity, -f.inventory_quantity AS delta,
       'correction' AS reason, 'logistics://update/' || g.barcode AS reference_uri
FROM gone g JOIN firsts f ON f.barcode = g.barcode
