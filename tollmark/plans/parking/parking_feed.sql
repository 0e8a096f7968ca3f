WITH entries AS (
    SELECT entered_at, merchant_id, transaction_id, amount, subscription_id, 'transaction' AS source
    FROM parking_stays JOIN tag_transactions USING (transaction_id) JOIN subscriptions USING (subscription_id)
    UNION ALL
    SELECT entered_at, merchant_id, transaction_id, amount, subscription_id, 'authorization' FROM auth_requests
)
SELECT DISTINCT entered_at::DATE AS day, transaction_id, amount, subscription_id, source
FROM entries JOIN merchants USING (merchant_id)
WHERE group_id = 30 AND entered_at >= DATE '2024-01-01'
