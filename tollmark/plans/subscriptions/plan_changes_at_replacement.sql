WITH represented AS (
    SELECT * FROM activations WHERE activated_at < DATE '2024-08-21'
    QUALIFY row_number() OVER (
        PARTITION BY subscription_id ORDER BY activated_at DESC, plan, monthly_fee, parent_subscription_id) = 1
)
SELECT o.plan AS old_plan, n.plan AS new_plan, count(*) AS moves,
       count(*) / sum(count(*)) OVER (PARTITION BY o.plan) AS share,
       sum(n.monthly_fee::DECIMAL(38, 2) - o.monthly_fee) AS fee_change
FROM represented n JOIN represented o ON o.subscription_id = n.parent_subscription_id
WHERE o.subscription_id <> n.subscription_id
GROUP BY o.plan, n.plan
