-- Each charged order's final amount against its web-store ERP invoice.
WITH t AS (SELECT DISTINCT * FROM balance_txns), c AS (
  SELECT t.*, p.issued_at, CAST(abs(t.amount) AS DECIMAL(18,2)) AS A, d.returns, d.refunds, d.transactions AS dt
  FROM t JOIN payouts p ON t.payout_id = p.id JOIN refund_docs d ON d.order_name = t.order_name
  WHERE t.type = 'REFUND'
), e AS (
  SELECT c.*,
    list_filter(flatten(list_transform(returns, lambda r: list_transform(coalesce(r.refunds, []),
        lambda f: {'refund': f, 'fees': r.shipping_fees}))), lambda x: x.refund.total = A)[1] AS return_hit,
    list_filter(refunds, lambda f: f.total = A) AS direct_hits,
    list_filter(dt, lambda x: x.kind = 'AUTHORIZATION' AND x.status = 'SUCCESS')[-1].amount AS auth,
    list_filter(dt, lambda x: x.kind = 'CAPTURE' AND x.status = 'SUCCESS')[-1].amount AS capture
  FROM c
), tiers AS (
  SELECT e.*,
    list_position(list_transform(direct_hits, lambda f: coalesce(len(f.lines), 0) = 0 AND coalesce(len(f.shipping), 0) = 0), false) AS first_real,
    CASE WHEN return_hit IS NOT NULL THEN 'return'
         WHEN len(direct_hits) > 0 THEN 'direct'
         WHEN auth IS NOT NULL AND capture IS NOT NULL AND auth - capture = A THEN 'auth' END AS tier
  FROM e
), auth_rows AS (
  SELECT replace(order_name, '#', '') AS order_number, right(payout_id, 10) AS payout_id,
         CAST(substr(transaction_date, 1, 10) AS DATE) AS refund_date, -A AS refund_amount_t,
         'Auth Release' AS upc, 'N/A' AS sku, 0 AS qty, -A AS subtotal, 0 AS tax, 0 AS shipping_t,
         0 AS shipping_tax_t, 0 AS return_shipping_fee_t, split_part(id, '/', -1) AS transaction_id,
         issued_at, transaction_date::TIMESTAMPTZ AS ts
  FROM tiers WHERE tier = 'auth'
), detail AS (
  SELECT coalesce(replace(t.order_name, '#', ''), 'N/A') AS order_ref, coalesce(t.amount, 0) AS amount,
         p.issued_at, t.transaction_date::TIMESTAMPTZ AS ts, split_part(t.id, '/', -1) AS transaction_id
  FROM t JOIN payouts p ON t.payout_id = p.id WHERE t.type = 'CHARGE'
), charges AS (
  SELECT order_ref, amount AS original_amount FROM detail
  QUALIFY row_number() OVER (PARTITION BY order_ref ORDER BY issued_at DESC, ts DESC, transaction_id DESC) = 1
), rel AS (
  SELECT order_number AS order_ref, refund_amount_t AS auth_release_amount FROM auth_rows
  QUALIFY row_number() OVER (PARTITION BY order_number ORDER BY issued_at DESC, ts DESC, transaction_id DESC) = 1
), erp AS (
  SELECT regexp_replace(ADDEBR, '^\s+|\s+$', '', 'g') AS order_ref, ADDEBA,
         regexp_replace(ADREFN, '^\s+|\s+$', '', 'g') AS inv
  FROM erp_receivables WHERE ADSLD = 120
  QUALIFY row_number() OVER (PARTITION BY regexp_replace(ADDEBR, '^\s+|\s+$', '', 'g')
                             ORDER BY regexp_replace(ADREFN, '^\s+|\s+$', '', 'g') ASC NULLS LAST) = 1
)
SELECT c.order_ref, c.original_amount, coalesce(r.auth_release_amount, 0) AS auth_release_amount,
       CAST(c.original_amount + coalesce(r.auth_release_amount, 0) AS DECIMAL(18,2)) AS total_amount,
       coalesce(e.ADDEBA, 0) AS erp_invoice_amount,
       CAST(c.original_amount + coalesce(r.auth_release_amount, 0) - coalesce(e.ADDEBA, 0) AS DECIMAL(18,2)) AS difference,
       e.inv AS erp_invoice_no
FROM charges c LEFT JOIN rel r ON r.order_ref = c.order_ref LEFT JOIN erp e ON e.order_ref = c.order_ref
