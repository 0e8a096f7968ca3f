WITH listed AS (
    SELECT root_subscription_id, year, month, count(*) FILTER (is_billable = 1) > 0 AS is_billed,
           max(remuneration) FILTER (is_billable = 1) AS remuneration
    FROM billing_history WHERE year IS NOT NULL AND month IS NOT NULL
    GROUP BY ALL
), used AS (
    SELECT root_subscription_id, year(posted_at)::INT AS year, month(posted_at)::INT AS month,
           count(*) AS charge_count, sum(amount) AS spend
    FROM (SELECT DISTINCT * FROM tag_transactions WHERE amount > 0 AND posted_at IS NOT NULL)
    JOIN (SELECT subscription_id, min(root_subscription_id) AS root_subscription_id FROM activations GROUP BY ALL)
        USING (subscription_id)
    GROUP BY ALL
)
SELECT u.root_subscription_id, u.year, u.month, if(same.is_billed IS NULL, 'missing', 'not_billable') AS finding,
       charge_count, spend, earlier.remuneration
FROM used u
LEFT JOIN listed same USING (root_subscription_id, year, month)
JOIN listed earlier ON earlier.root_subscription_id = u.root_subscription_id AND earlier.is_billed
    AND (earlier.year, earlier.month) < (u.year, u.month)
WHERE same.is_billed IS NOT TRUE
QUALIFY row_number() OVER (
    PARTITION BY u.root_subscription_id, u.year, u.month ORDER BY earlier.year DESC, earlier.month DESC) = 1
