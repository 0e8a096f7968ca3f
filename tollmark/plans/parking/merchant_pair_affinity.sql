WITH visits AS (
    SELECT *, count(*) OVER (PARTITION BY merchant_id) AS audience
    FROM (SELECT DISTINCT subscription_id, merchant_id
          FROM tag_transactions JOIN parking_stays USING (transaction_id)
          WHERE subscription_id IS NOT NULL AND merchant_id IS NOT NULL)
)
SELECT a.merchant_id AS merchant_a, b.merchant_id AS merchant_b, count(*) AS shared_subscriptions,
       count(*) / (a.audience + b.audience - count(*)) AS jaccard,
       count(*) * (SELECT count(DISTINCT subscription_id) FROM visits) / (a.audience * b.audience) AS lift
FROM visits a JOIN visits b ON a.subscription_id = b.subscription_id AND a.merchant_id < b.merchant_id
GROUP BY a.merchant_id, b.merchant_id, a.audience, b.audience
HAVING count(*) >= 3
