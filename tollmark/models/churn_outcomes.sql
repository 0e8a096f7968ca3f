WITH contracts AS (
    SELECT root_subscription_id, cutoff, first(plan ORDER BY activated_at, plan) AS first_plan,
           count(*) FILTER (activated_at < cutoff + 90 AND (cancelled_at < cutoff + 90) IS NOT TRUE) = 0 AS churned
    FROM (SELECT *, unnest([DATE '2024-02-01', DATE '2024-05-01']) AS cutoff FROM activations)
    WHERE root_subscription_id IS NOT NULL
    GROUP BY root_subscription_id, cutoff
    HAVING bool_or(activated_at < cutoff AND (cancelled_at < cutoff) IS NOT TRUE)
)
SELECT root_subscription_id, churned,
       coalesce(avg(churned::INT) FILTER (cutoff = DATE '2024-02-01') OVER (PARTITION BY first_plan),
                avg(churned::INT) FILTER (cutoff = DATE '2024-02-01') OVER ()) AS baseline
FROM contracts
QUALIFY cutoff = DATE '2024-05-01'
