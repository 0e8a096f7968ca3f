SELECT subscription_id, window_start, count(DISTINCT merchant_id) AS merchant_count,
       min(entered_at) AS first_entered_at, max(entered_at) AS last_entered_at
FROM (SELECT *, time_bucket(INTERVAL 15 MINUTES, entered_at) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
      FROM auth_requests WHERE subscription_id IS NOT NULL AND merchant_id IS NOT NULL AND entered_at IS NOT NULL)
GROUP BY subscription_id, window_start
HAVING merchant_count >= 3
