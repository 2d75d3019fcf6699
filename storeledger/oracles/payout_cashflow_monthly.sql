-- Payout cash per issue month and currency, paid and not yet paid.
SELECT substr(issued_at, 1, 7) AS month, currency, count(*) AS payouts,
       CAST(sum(coalesce(net, 0)) AS DECIMAL(18,2)) AS net,
       CAST(coalesce(sum(net) FILTER (WHERE status = 'PAID'), 0) AS DECIMAL(18,2)) AS paid_net,
       CAST(sum(coalesce(charges_gross, 0)) AS DECIMAL(18,2)) AS charges_gross,
       CAST(sum(coalesce(charges_fee, 0)) AS DECIMAL(18,2)) AS charges_fee
FROM payouts GROUP BY 1, 2
