-- Charges, Refunds and Adjustments rows per payout.
SELECT right(id, 10) AS payout_id, 'Charges' AS category, coalesce(charges_gross, 0) AS gross,
       coalesce(charges_fee, 0) AS fees, CAST(coalesce(charges_gross, 0) - coalesce(charges_fee, 0) AS DECIMAL(18,2)) AS total
FROM payouts
UNION ALL
SELECT right(id, 10), 'Refunds', coalesce(refunds_fee_gross, 0), 0, coalesce(refunds_fee_gross, 0) FROM payouts
UNION ALL
SELECT right(id, 10), 'Adjustments', coalesce(adjustments_gross, 0), 0, coalesce(adjustments_gross, 0) FROM payouts
