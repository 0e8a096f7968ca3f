SELECT subscription_id, count(*) AS transaction_count, count(*) FILTER (amount < 0) AS refund_count,
       coalesce(sum(amount), 0) AS total_amount, min(posted_at) AS first_posted_at, max(posted_at) AS last_posted_at
FROM (SELECT DISTINCT * FROM tag_transactions)
GROUP BY subscription_id
