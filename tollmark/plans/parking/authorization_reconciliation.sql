WITH requested AS (
    SELECT transaction_id, count(*) AS requests,
           first(amount ORDER BY entered_at DESC NULLS LAST, amount DESC NULLS LAST) AS requested_amount
    FROM (SELECT DISTINCT * FROM auth_requests WHERE transaction_id IS NOT NULL)
    GROUP BY ALL
), considered AS (
    SELECT transaction_id FROM requested
    UNION
    SELECT transaction_id FROM tag_transactions JOIN parking_stays USING (transaction_id)
    WHERE merchant_id IN (SELECT merchant_id FROM auth_requests)
)
SELECT c.transaction_id, coalesce(requests, 0) AS request_count, requested_amount, t.amount AS settled_amount,
       t.amount::DECIMAL(38, 2) - requested_amount AS difference,
       CASE WHEN t.transaction_id IS NULL THEN 'unsettled'
            WHEN requests IS NULL THEN 'not_requested'
            WHEN difference IS NULL THEN 'amount_unknown'
            WHEN difference <> 0 THEN 'amount_differs' END AS status
FROM considered c
LEFT JOIN requested r ON r.transaction_id = c.transaction_id
LEFT JOIN (SELECT DISTINCT * FROM tag_transactions) t ON t.transaction_id = c.transaction_id
WHERE status IS NOT NULL
