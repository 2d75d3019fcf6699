-- One row per catalog variant; repeated page rows are identical copies.
SELECT DISTINCT variant_id, product_id, inventory_item_id, sku, barcode, inventory_quantity, available_for_sale
FROM variants
