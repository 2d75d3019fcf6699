-- Variant ids and stored barcodes of the first product in catalog order.
SELECT DISTINCT variant_id, barcode
FROM variants
WHERE product_id = (SELECT min(product_id) FROM variants)
