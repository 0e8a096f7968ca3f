WITH monthly AS (
    SELECT date_trunc('month', posted_at)::DATE AS month, group_id, merchant_id, sum(amount) AS revenue
    FROM (SELECT DISTINCT transaction_id, merchant_id FROM parking_stays)
    JOIN (SELECT DISTINCT * FROM tag_transactions) USING (transaction_id)
    JOIN merchants USING (merchant_id)
    WHERE posted_at IS NOT NULL AND amount IS NOT NULL AND group_id IS NOT NULL
    GROUP BY ALL
)
SELECT m.month, m.group_id,
       row_number() OVER (PARTITION BY m.month, m.group_id ORDER BY m.revenue DESC, m.merchant_id)::INT AS position,
       m.merchant_id, m.revenue,
       m.revenue::DOUBLE / nullif(sum(m.revenue) OVER (PARTITION BY m.month, m.group_id), 0) AS share,
       earlier.revenue AS previous_revenue
FROM monthly m
LEFT JOIN monthly earlier ON earlier.merchant_id = m.merchant_id AND earlier.month = m.month - INTERVAL 1 MONTH
QUALIFY position <= 3
