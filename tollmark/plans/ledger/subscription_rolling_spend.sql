WITH daily AS (
    SELECT subscription_id, posted_at::DATE AS day, sum(coalesce(amount, 0)) AS amount, count(*) AS charges
    FROM (SELECT DISTINCT * FROM tag_transactions)
    WHERE subscription_id IS NOT NULL AND posted_at IS NOT NULL
    GROUP BY ALL
)
SELECT d.subscription_id, d.day, d.amount AS day_amount,
       sum(e.amount) FILTER (d.day - e.day < 30) AS amount_30d,
       (sum(e.charges) FILTER (d.day - e.day < 30))::BIGINT AS transactions_30d,
       (min(d.day - e.day) FILTER (e.day < d.day))::INT AS days_since_previous
FROM daily d JOIN daily e ON e.subscription_id = d.subscription_id AND e.day <= d.day
GROUP BY ALL
