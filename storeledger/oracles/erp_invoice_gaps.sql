-- Charged orders missing from the ERP and web-store ERP invoices never charged.
WITH t AS (SELECT DISTINCT * FROM balance_txns), l AS (
  SELECT replace(order_name, '#', '') AS order_ref, CAST(sum(amount) AS DECIMAL(18,2)) AS ledger_amount
  FROM t WHERE type = 'CHARGE' AND order_name IS NOT NULL GROUP BY 1
), e AS (
  SELECT regexp_replace(ADDEBR, '^\s+|\s+$', '', 'g') AS order_ref, CAST(sum(ADDEBA) AS DECIMAL(18,2)) AS erp_amount
  FROM erp_receivables WHERE ADSLD = 120 GROUP BY 1
)
SELECT l.order_ref, 'missing_in_erp' AS side, l.ledger_amount, NULL::DECIMAL(18,2) AS erp_amount
FROM l WHERE l.order_ref NOT IN (SELECT order_ref FROM e WHERE order_ref IS NOT NULL)
UNION ALL
SELECT e.order_ref, 'not_in_ledger', NULL, e.erp_amount
FROM e WHERE e.order_ref NOT IN (SELECT order_ref FROM l WHERE order_ref IS NOT NULL)
