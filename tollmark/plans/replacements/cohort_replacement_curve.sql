WITH members AS (
    SELECT subscription_id, date_trunc('month', min(activated_at))::DATE AS cohort_month
    FROM activations WHERE is_individual = 1 AND parent_subscription_id IS NULL
    GROUP BY subscription_id
    HAVING cohort_month BETWEEN DATE '2023-03-01' AND DATE '2024-07-01'
), ages AS (
    SELECT cohort_month,
           (SELECT date_diff('month', cohort_month, min(order_date)) FROM replacement_history
            WHERE root_subscription_id = subscription_id
              AND order_date >= cohort_month AND order_date < DATE '2024-08-01') AS replaced_at,
           unnest(generate_series(0, date_diff('month', cohort_month, DATE '2024-07-01')))::INT AS age_months
    FROM members
)
SELECT cohort_month, age_months, count(*) AS cohort_size,
       count(*) FILTER (replaced_at = age_months) AS newly_replaced,
       count(*) FILTER (replaced_at <= age_months) AS replaced_so_far,
       replaced_so_far / cohort_size AS replaced_share
FROM ages
GROUP BY cohort_month, age_months
