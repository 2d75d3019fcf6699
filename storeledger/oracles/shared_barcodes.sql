-- Trimmed barcodes held by two or more distinct variants.
WITH v AS (
  SELECT DISTINCT variant_id, barcode, regexp_replace(barcode, '^\s+|\s+$', '', 'g') AS key FROM variants
)
SELECT key AS barcode, count(DISTINCT variant_id) AS variants,
       list_sort(list_distinct(list(variant_id))) AS variant_ids,
       bool_or(barcode <> key) AS padded
FROM v
WHERE key IS NOT NULL AND key <> ''
GROUP BY key
HAVING count(DISTINCT variant_id) >= 2
