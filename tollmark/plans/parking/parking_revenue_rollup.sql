WITH charges AS (
    SELECT date_trunc('month', posted_at)::DATE AS month, group_id, merchant_id, subscription_id, amount, discount
    FROM tag_transactions JOIN parking_stays USING (transaction_id) JOIN merchants USING (merchant_id)
    WHERE posted_at >= DATE '2024-01-01'
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY entered_at, merchant_id, discount) = 1
)
SELECT CASE grouping(month, group_id, merchant_id)
           WHEN 0 THEN 'merchant' WHEN 1 THEN 'group' WHEN 3 THEN 'month' ELSE 'total' END AS level,
       month, group_id, merchant_id,
       count(*) AS transaction_count, count(DISTINCT subscription_id) AS subscription_count,
       sum(amount) AS net_amount, sum(amount::DECIMAL(38, 2) + discount) AS gross_amount
FROM charges
GROUP BY ROLLUP (month, group_id, merchant_id)
HAVING count(*) > 0
