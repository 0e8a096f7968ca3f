SELECT root_subscription_id,
       count(DISTINCT subscription_id) FILTER (parent_subscription_id IS NOT NULL AND activated_at < cutoff)
           AS prior_replacements,
       count(parent_subscription_id) FILTER (activated_at >= cutoff AND activated_at < cutoff + 180) > 0 AS replaced,
       prior_replacements AS baseline
FROM (SELECT *, DATE '2024-02-01' AS cutoff FROM activations)
WHERE root_subscription_id IS NOT NULL
GROUP BY root_subscription_id
HAVING bool_or(activated_at < cutoff AND (cancelled_at < cutoff) IS NOT TRUE)
