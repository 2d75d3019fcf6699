-- One row per payout with its summary amounts; absent amounts are 0.
SELECT CAST(substr(issued_at, 1, 10) AS DATE) AS payout_date, right(id, 10) AS payout_id, status,
       coalesce(charges_gross, 0) AS charges, coalesce(refunds_fee_gross, 0) AS refunds,
       coalesce(adjustments_gross, 0) AS adjustments, coalesce(reserved_funds_gross, 0) AS reserved_funds,
       coalesce(charges_fee, 0) AS fees, coalesce(retried_payouts_gross, 0) AS retried_amount,
       net AS total, currency
FROM payouts
