-- Distinct non-blank catalog barcodes (as stored) and the variants carrying each.
SELECT barcode, count(DISTINCT variant_id) AS variants
FROM variants
WHERE barcode IS NOT NULL AND regexp_replace(barcode, '^\s+|\s+$', '', 'g') <> ''
GROUP BY barcode
