SELECT subscription_id, count(*) AS transaction_count,
       avg((transaction_id IN (SELECT transaction_id FROM parking_stays))::INT) AS parking_share,
       avg((dayname(posted_at) IN ('Saturday', 'Sunday'))::INT) AS weekend_share,
       avg((posted_at::TIME >= TIME '18:00')::INT) AS evening_share
FROM (SELECT DISTINCT * FROM tag_transactions)
WHERE subscription_id IS NOT NULL AND posted_at IS NOT NULL
GROUP BY subscription_id
