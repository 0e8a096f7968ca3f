WITH owners AS (
    SELECT * FROM activations WHERE activated_at IS NOT NULL AND customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY subscription_id
        ORDER BY activated_at DESC, customer_id, monthly_fee NULLS LAST, cancelled_at NULLS LAST) = 1
), fees AS (
    SELECT customer_id, start::DATE AS month, count(*) AS owing, sum(monthly_fee) AS fees
    FROM owners, generate_series(DATE '2023-09-01', DATE '2024-08-01', INTERVAL 1 MONTH) months(start)
    WHERE activated_at < start AND (cancelled_at IS NULL OR cancelled_at >= start)
    GROUP BY ALL
), usage AS (
    SELECT customer_id, date_trunc('month', posted_at)::DATE AS month, count(*) AS transactions,
           sum(amount) FILTER (amount > 0 AND is_parking) AS parking,
           sum(amount) FILTER (amount > 0 AND NOT is_parking) AS tolls,
           sum(amount) FILTER (amount < 0) AS refunds
    FROM (SELECT DISTINCT *, transaction_id IN (SELECT transaction_id FROM parking_stays) AS is_parking
          FROM tag_transactions WHERE posted_at >= DATE '2023-09-01' AND posted_at < DATE '2024-09-01')
    JOIN owners USING (subscription_id)
    GROUP BY ALL
)
SELECT customer_id, month, coalesce(owing, 0) AS fee_subscriptions, coalesce(fees.fees, 0) AS plan_fees,
       coalesce(transactions, 0) AS transaction_count, coalesce(parking, 0) AS parking_amount,
       coalesce(tolls, 0) AS toll_amount, coalesce(refunds, 0) AS refund_amount,
       plan_fees + parking_amount + toll_amount + refund_amount AS total_due
FROM fees FULL JOIN usage USING (customer_id, month)
