-- Each payout's stated net and charges against its assigned ledger rows.
WITH t AS (SELECT DISTINCT * FROM balance_txns), s AS (
  SELECT payout_id, sum(net) AS n, sum(amount) FILTER (WHERE type = 'CHARGE') AS c, count(*) AS k
  FROM t WHERE type <> 'TRANSFER' AND payout_id IS NOT NULL GROUP BY payout_id
)
SELECT p.id AS payout_id, p.net,
       CAST(coalesce(s.n, 0) AS DECIMAL(18,2)) AS ledger_net,
       CAST(p.net - coalesce(s.n, 0) AS DECIMAL(18,2)) AS net_difference,
       coalesce(p.charges_gross, 0) AS charges_gross,
       CAST(coalesce(s.c, 0) AS DECIMAL(18,2)) AS ledger_charges,
       CAST(coalesce(p.charges_gross, 0) - coalesce(s.c, 0) AS DECIMAL(18,2)) AS charges_difference,
       coalesce(s.k, 0) AS txn_count
FROM payouts p LEFT JOIN s ON s.payout_id = p.id
