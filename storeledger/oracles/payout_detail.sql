-- Ledger transactions paid out in the payouts, transfers excluded.
WITH t AS (SELECT DISTINCT * FROM balance_txns)
SELECT right(p.id, 10) AS payout_id, CAST(substr(t.transaction_date, 1, 10) AS DATE) AS transaction_date,
       t.type, coalesce(replace(t.order_name, '#', ''), 'N/A') AS order_ref,
       coalesce(t.amount, 0) AS amount, coalesce(t.fee, 0) AS fee, coalesce(t.net, 0) AS net,
       p.currency, split_part(t.id, '/', -1) AS transaction_id
FROM t JOIN payouts p ON t.payout_id = p.id
WHERE t.type <> 'TRANSFER'
