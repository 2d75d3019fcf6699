-- Refund transactions (any payout) that no tier explains, with the reason.
WITH t AS (SELECT DISTINCT * FROM balance_txns WHERE type = 'REFUND'), c AS (
  SELECT t.id, CAST(abs(t.amount) AS DECIMAL(18,2)) AS A, d.returns, d.refunds, d.transactions AS dt
  FROM t JOIN refund_docs d ON d.order_name = t.order_name
), e AS (
  SELECT id,
    len(list_filter(flatten(list_transform(returns, lambda r: coalesce(r.refunds, []))), lambda f: f.total = A)) > 0 AS ret,
    len(list_filter(refunds, lambda f: f.total = A)) > 0 AS dir,
    list_filter(dt, lambda x: x.kind = 'AUTHORIZATION' AND x.status = 'SUCCESS')[-1].amount AS auth,
    list_filter(dt, lambda x: x.kind = 'CAPTURE' AND x.status = 'SUCCESS')[-1].amount AS capture, A
  FROM c
), matched AS (
  SELECT id FROM e WHERE ret OR dir OR (auth IS NOT NULL AND capture IS NOT NULL AND auth - capture = A)
)
SELECT split_part(t.id, '/', -1) AS transaction_id, t.order_name, t.payout_id, t.amount,
       CASE WHEN t.order_name IS NULL THEN 'no_order'
            WHEN NOT EXISTS (SELECT 1 FROM refund_docs d WHERE d.order_name = t.order_name) THEN 'no_document'
            ELSE 'no_match' END AS reason
FROM t WHERE t.id NOT IN (SELECT id FROM matched)
