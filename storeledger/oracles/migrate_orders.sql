-- Legacy orders (copies collapsed) joined to addresses, in the import layout.
WITH o AS (SELECT DISTINCT * FROM legacy_orders)
SELECT o.entity_id, o.increment_id AS "Name",
       strftime(try_strptime(o.created_at, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%dT%H:%M:%SZ') AS "Created at",
       o.updated_at, o.base_grand_total AS "Total", o.base_total_paid AS "Financial Status",
       o.status AS "Fulfillment Status", o.customer_email AS "Email",
       a.billing_firstname || ' ' || a.billing_lastname AS "Billing Name",
       a.shipping_firstname || ' ' || a.shipping_lastname AS "Shipping Name",
       o.base_total_tax AS "Taxes", o.base_shipping_amount AS "Shipping", o.store_id,
       a.parent_id, a.address_type, a.billing_firstname, a.billing_lastname, a.shipping_firstname,
       a.shipping_lastname, a.created_at AS created_at_y, a.email AS email_y, a.city
FROM o LEFT JOIN legacy_addresses a ON o.entity_id IS NOT DISTINCT FROM a.entity_id
