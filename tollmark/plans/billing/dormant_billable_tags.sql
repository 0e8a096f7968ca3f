WITH tags AS (
    SELECT tag_id, max(activation_date) AS activation_date, max(posted_at)::DATE AS last_used,
           max(remuneration) AS remuneration
    FROM billing_history b
    LEFT JOIN tag_transactions t ON t.subscription_id = b.subscription_id AND t.posted_at < DATE '2024-08-21'
    WHERE is_billable = 1 AND year = 2024 AND month = 8 AND tag_id IS NOT NULL
    GROUP BY tag_id
)
SELECT tag_id, activation_date, last_used,
       (DATE '2024-08-21' - greatest(last_used, activation_date))::INT AS idle_days, remuneration
FROM tags
WHERE idle_days >= 90
