-- Current version of every storefront order: the latest landing per id.
SELECT id, name, tags, created_at, financial_status, fulfillment_status, currency,
       subtotal_price, total_discounts, total_tax, total_shipping_price, landed_at
FROM store_orders
WHERE landed_at <= (SELECT max(landed_at) FROM store_orders)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at DESC) = 1
