WITH charges AS (
    SELECT *, posted_at > lag(posted_at) OVER (PARTITION BY subscription_id ORDER BY posted_at) + INTERVAL 1 HOUR
               AS after_pause
    FROM (SELECT DISTINCT * FROM tag_transactions) WHERE subscription_id IS NOT NULL AND posted_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY subscription_id ORDER BY posted_at) AS trip FROM charges
)
SELECT subscription_id, min(posted_at) AS trip_start, max(posted_at) AS trip_end,
       count(*) AS charge_count, coalesce(sum(amount), 0) AS amount
FROM numbered
GROUP BY subscription_id, trip
