WITH members AS (
    SELECT b.root_subscription_id AS contract, b.reference_date AS cohort_month
    FROM billing_history b
    JOIN activations a ON a.subscription_id = b.root_subscription_id
        AND date_trunc('month', a.activated_at) = b.reference_date
    WHERE is_billable = 1 AND is_individual = 1 AND parent_subscription_id IS NULL
      AND reference_date >= DATE '2023-03-01' AND reference_date < DATE '2024-08-20'
)
SELECT cohort_month,
       coalesce(printf('M%02d', date_diff('month', cohort_month, order_date)), 'no_replacement') AS bucket,
       count(DISTINCT contract) AS contracts, count(DISTINCT root_subscription_id) AS replaced_contracts
FROM members
LEFT JOIN replacement_history ON root_subscription_id = contract
    AND order_date > last_day(cohort_month) AND order_date < DATE '2024-08-01'
GROUP BY ALL
ORDER BY cohort_month, bucket
