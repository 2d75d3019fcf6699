-- Each current order with its charges, refunds, payouts and ERP invoices, and the first stage that isn't done.
WITH orders AS (
  SELECT * FROM store_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at DESC) = 1
), txns AS (
  SELECT b.*, p.id IS NOT NULL AS paid
  FROM (SELECT DISTINCT * FROM balance_txns) b
  LEFT JOIN (SELECT DISTINCT id FROM payouts WHERE status = 'PAID') p ON p.id = b.payout_id
), money AS (
  SELECT order_name, sum(amount) FILTER (type = 'CHARGE') AS charged, sum(amount) FILTER (type = 'REFUND') AS refunded,
         sum(net) FILTER (paid) AS paid_out, count(*) FILTER (type = 'CHARGE') AS charges,
         count(*) FILTER (type = 'CHARGE' AND NOT paid) AS open_charges
  FROM txns GROUP BY order_name
), invoices AS (
  SELECT regexp_replace(ADDEBR, '^\s+|\s+$', '', 'g') AS ref, sum(ADDEBA) AS invoiced
  FROM erp_receivables WHERE ADSLD = 120 GROUP BY ALL
)
SELECT o.id AS order_id, o.name, o.currency,
       coalesce(o.subtotal_price, 0) + coalesce(o.total_tax, 0) + coalesce(o.total_shipping_price, 0) AS order_value,
       coalesce(m.charged, 0) AS charged, coalesce(m.refunded, 0) AS refunded, coalesce(m.paid_out, 0) AS paid_out,
       coalesce(i.invoiced, 0) AS invoiced,
       CASE WHEN coalesce(m.charges, 0) = 0 THEN 'not_charged' WHEN i.ref IS NULL THEN 'not_invoiced'
            WHEN m.open_charges > 0 THEN 'awaiting_payout' ELSE 'settled' END AS stage
FROM orders o LEFT JOIN money m ON m.order_name = o.name LEFT JOIN invoices i ON i.ref = replace(o.name, '#', '')
