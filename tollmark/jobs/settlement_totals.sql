SELECT group_id, count(*) AS record_count, coalesce(sum(amount), 0) AS amount,
       first(transaction_id ORDER BY posted_at, transaction_id) AS first_transaction_id,
       last(transaction_id ORDER BY posted_at, transaction_id) AS last_transaction_id
FROM (
    SELECT t.*, m.group_id
    FROM tag_transactions t JOIN parking_stays s USING (transaction_id) JOIN merchants m USING (merchant_id)
    WHERE t.posted_at < DATE '2024-08-21' AND m.group_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY s.entered_at NULLS LAST, merchant_id) = 1
)
GROUP BY group_id
