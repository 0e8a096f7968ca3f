SELECT row_number() OVER posting AS seq, transaction_id, posted_at, amount,
       sum(coalesce(amount, 0)) OVER posting AS running_amount
FROM (SELECT DISTINCT * FROM tag_transactions)
WINDOW posting AS (ORDER BY posted_at NULLS LAST, transaction_id)
