WITH charges AS (
    SELECT * FROM tag_transactions JOIN parking_stays USING (transaction_id)
    WHERE posted_at IS NOT NULL AND entered_at IS NOT NULL AND merchant_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY entered_at, merchant_id) = 1
)
SELECT entered_at::DATE AS day, merchant_id, count(*) AS transaction_count, sum(amount) AS amount,
       count(*) FILTER (date_diff('month', entered_at, posted_at) > 0) AS late_count
FROM charges
GROUP BY ALL
