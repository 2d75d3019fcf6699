-- All refund explanation rows of the three tiers.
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
), ret AS (
  SELECT tiers.*, unnest(return_hit.refund.lines) AS line, generate_subscripts(return_hit.refund.lines, 1) AS pos
  FROM tiers WHERE tier = 'return'
), ret_rows AS (
  SELECT replace(order_name, '#', '') AS order_number, right(payout_id, 10) AS payout_id,
         CAST(substr(transaction_date, 1, 10) AS DATE) AS refund_date,
         CASE WHEN pos = 1 THEN -A ELSE 0 END AS refund_amount_t,
         coalesce(line.variant.barcode, 'N/A') AS upc, line.sku AS sku, line.quantity AS qty,
         -abs(line.subtotal) AS subtotal, -abs(line.tax) AS tax,
         CASE WHEN pos = 1 THEN -abs(coalesce(list_sum(list_transform(return_hit.refund.shipping, lambda s: coalesce(s.subtotal, 0))), 0)) ELSE 0 END AS shipping_t,
         CASE WHEN pos = 1 THEN -abs(coalesce(list_sum(list_transform(return_hit.refund.shipping, lambda s: coalesce(s.tax, 0))), 0)) ELSE 0 END AS shipping_tax_t,
         CASE WHEN pos = 1 THEN coalesce(return_hit.fees[1], 0) ELSE 0 END AS return_shipping_fee_t,
         split_part(id, '/', -1) AS transaction_id, issued_at, transaction_date::TIMESTAMPTZ AS ts
  FROM ret
), manual AS (
  SELECT tiers.*, unnest(CASE WHEN first_real > 0 THEN direct_hits[1:first_real - 1] ELSE direct_hits END) AS m
  FROM tiers WHERE tier = 'direct'
), real AS (
  SELECT tiers.*, direct_hits[first_real] AS r FROM tiers WHERE tier = 'direct' AND first_real > 0
), real_lines AS (
  SELECT real.*, unnest(r.lines) AS line, generate_subscripts(r.lines, 1) AS pos FROM real
), dir_rows AS (
  SELECT replace(order_name, '#', '') AS order_number, right(payout_id, 10) AS payout_id,
         CAST(substr(m.created_at, 1, 10) AS DATE) AS refund_date, -A AS refund_amount_t,
         'Manual Refund' AS upc, 'N/A' AS sku, 0 AS qty, -A AS subtotal, 0 AS tax, 0 AS shipping_t,
         0 AS shipping_tax_t, 0 AS return_shipping_fee_t, split_part(id, '/', -1) AS transaction_id,
         issued_at, transaction_date::TIMESTAMPTZ AS ts
  FROM manual
  UNION ALL
  SELECT replace(order_name, '#', ''), right(payout_id, 10), CAST(substr(r.created_at, 1, 10) AS DATE),
         CASE WHEN pos = 1 THEN -A ELSE 0 END,
         coalesce(line.variant.barcode, 'N/A'), line.sku, line.quantity,
         -abs(line.subtotal), -abs(line.tax),
         CASE WHEN pos = 1 THEN -abs(coalesce(list_sum(list_transform(r.shipping, lambda s: coalesce(s.subtotal, 0))), 0)) ELSE 0 END,
         CASE WHEN pos = 1 THEN -abs(coalesce(list_sum(list_transform(r.shipping, lambda s: coalesce(s.tax, 0))), 0)) ELSE 0 END,
         0, split_part(id, '/', -1), issued_at, transaction_date::TIMESTAMPTZ
  FROM real_lines
), auth_rows AS (
  SELECT replace(order_name, '#', '') AS order_number, right(payout_id, 10) AS payout_id,
         CAST(substr(transaction_date, 1, 10) AS DATE) AS refund_date, -A AS refund_amount_t,
         'Auth Release' AS upc, 'N/A' AS sku, 0 AS qty, -A AS subtotal, 0 AS tax, 0 AS shipping_t,
         0 AS shipping_tax_t, 0 AS return_shipping_fee_t, split_part(id, '/', -1) AS transaction_id,
         issued_at, transaction_date::TIMESTAMPTZ AS ts
  FROM tiers WHERE tier = 'auth'
)
SELECT order_number, payout_id, refund_date, refund_amount_t, upc, sku, qty, subtotal, tax, shipping_t, shipping_tax_t, return_shipping_fee_t, transaction_id FROM ret_rows UNION ALL SELECT order_number, payout_id, refund_date, refund_amount_t, upc, sku, qty, subtotal, tax, shipping_t, shipping_tax_t, return_shipping_fee_t, transaction_id FROM dir_rows UNION ALL SELECT order_number, payout_id, refund_date, refund_amount_t, upc, sku, qty, subtotal, tax, shipping_t, shipping_tax_t, return_shipping_fee_t, transaction_id FROM auth_rows
