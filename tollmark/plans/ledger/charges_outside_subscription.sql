SELECT t.transaction_id, t.subscription_id, t.posted_at, t.amount,
       CASE WHEN min(a.activated_at) IS NULL THEN 'never_activated'
            WHEN t.posted_at < min(a.activated_at) THEN 'before_activation'
            ELSE 'after_cancellation' END AS reason
FROM tag_transactions t LEFT JOIN activations a USING (subscription_id)
WHERE t.subscription_id IS NOT NULL AND t.posted_at IS NOT NULL
GROUP BY t.transaction_id, t.subscription_id, t.posted_at, t.amount
HAVING count(*) FILTER (
    a.activated_at <= t.posted_at AND (a.cancelled_at IS NULL OR a.cancelled_at > t.posted_at)) = 0
