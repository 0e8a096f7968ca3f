WITH members AS (
    SELECT subscription_id, coalesce(min(root_subscription_id), subscription_id) AS contract,
           min(activated_at) AS activated_at
    FROM activations GROUP BY subscription_id
), payments AS (
    SELECT root_subscription_id, max(remuneration) AS paid
    FROM billing_history WHERE is_billable = 1 AND year IS NOT NULL AND month IS NOT NULL AND tag_id IS NOT NULL
    GROUP BY root_subscription_id, year, month, tag_id
)
SELECT contract AS root_subscription_id, count(DISTINCT subscription_id) AS subscription_count,
       min(activated_at) AS first_activated_at, count(transaction_id) AS transaction_count,
       coalesce(sum(amount), 0) AS spend, max(posted_at) AS last_posted_at,
       (SELECT coalesce(sum(paid), 0) FROM payments p WHERE p.root_subscription_id = contract) AS remuneration,
       (SELECT count(DISTINCT order_number) FROM replacement_history h WHERE h.root_subscription_id = contract)
           AS replacement_count
FROM members LEFT JOIN (SELECT DISTINCT * FROM tag_transactions) USING (subscription_id)
GROUP BY contract
