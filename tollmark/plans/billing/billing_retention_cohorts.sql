WITH billed AS (
    SELECT root_subscription_id, date_trunc('month', reference_date)::DATE AS billed_in, campaign_code,
           min(billed_in) OVER (PARTITION BY root_subscription_id) AS cohort_month
    FROM billing_history
    WHERE is_billable = 1 AND root_subscription_id IS NOT NULL AND reference_date < DATE '2024-08-20'
), contracts AS (
    SELECT cohort_month, list(date_diff('month', cohort_month, billed_in)) AS ages,
           if(bool_or(billed_in = cohort_month AND campaign_code LIKE '%BankOffer%'), 'landing_page', 'migrated')
               AS origin,
           unnest(generate_series(0, date_diff('month', cohort_month, DATE '2024-08-01')))::INT AS age_months
    FROM billed WHERE cohort_month >= DATE '2023-03-01'
    GROUP BY root_subscription_id, cohort_month
)
SELECT cohort_month, origin, age_months, count(*) AS cohort_size,
       count(*) FILTER (list_contains(ages, age_months)) AS billable_contracts,
       billable_contracts / cohort_size AS retention
FROM contracts
GROUP BY cohort_month, origin, age_months
