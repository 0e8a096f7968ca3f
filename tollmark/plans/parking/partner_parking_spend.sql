WITH covered AS (
    SELECT DISTINCT contract.partner_id AS partner_id,
           ltrim(translate(contract.document, '.-', ''), '0') AS document, subscription_id
    FROM (SELECT subscription_id, unnest(partner_contracts) AS contract FROM subscriptions)
    WHERE contract.partner_id IS NOT NULL
)
SELECT partner_id, document, date_trunc('month', posted_at)::DATE AS month,
       count(DISTINCT transaction_id) AS transaction_count,
       count(DISTINCT subscription_id) AS subscription_count, sum(amount) AS amount
FROM (SELECT DISTINCT * FROM tag_transactions) JOIN covered USING (subscription_id)
WHERE posted_at >= DATE '2024-01-01' AND transaction_id IN (SELECT transaction_id FROM parking_stays)
GROUP BY ALL
