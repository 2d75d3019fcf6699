-- The streamed ledger table: every transaction id once.
SELECT DISTINCT id, transaction_date, type, order_name, payout_id, amount, fee, net FROM balance_txns
