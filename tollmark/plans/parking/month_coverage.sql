SELECT DISTINCT date_trunc('month', posted_at)::DATE AS month
FROM tag_transactions
JOIN parking_stays USING (transaction_id)
JOIN merchants USING (merchant_id)
WHERE group_id = 30 AND posted_at >= DATE '2024-05-01'
ORDER BY month
