-- Sellable variants absent from the newest drop, flagged when whitelisted.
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
)
SELECT s.variant_id, s.sku, s.barcode, s.inventory_quantity AS original_inventory_quantity,
       s.barcode IN (SELECT barcode FROM white) AS whitelisted
FROM stale s
