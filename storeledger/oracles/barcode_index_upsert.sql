-- Barcode index from an empty start: the last variant in catalog order per stored barcode.
WITH cat AS (SELECT DISTINCT * FROM variants)
SELECT barcode, variant_id, inventory_item_id, product_id
FROM cat
WHERE barcode IS NOT NULL AND regexp_replace(barcode, '^\s+|\s+$', '', 'g') <> ''
QUALIFY row_number() OVER (PARTITION BY barcode ORDER BY product_id DESC, variant_id DESC) = 1
