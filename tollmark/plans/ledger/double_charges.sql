WITH charges AS (
    SELECT transaction_id, subscription_id, merchant_id, entered_at, amount
    FROM tag_transactions JOIN parking_stays USING (transaction_id)
    WHERE subscription_id IS NOT NULL AND amount > 0 AND entered_at IS NOT NULL AND merchant_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY entered_at, merchant_id) = 1
)
SELECT transaction_id, lag(transaction_id) OVER series AS previous_transaction_id,
       subscription_id, merchant_id, entered_at, amount
FROM charges
WINDOW series AS (PARTITION BY subscription_id, merchant_id, amount ORDER BY entered_at, transaction_id)
QUALIFY entered_at <= lag(entered_at) OVER series + INTERVAL 300 SECONDS
