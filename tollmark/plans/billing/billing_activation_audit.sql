SELECT b.month, b.tag_id, b.subscription_id,
       CASE WHEN count(a.subscription_id) = 0 THEN 'no_activation'
            WHEN count(*) FILTER (a.tag_id = b.tag_id) = 0 THEN 'other_tag'
            WHEN count(*) FILTER (a.tag_id = b.tag_id AND a.activated_at::DATE <= last_day(b.month)) = 0
                THEN 'not_yet_active'
            WHEN count(*) FILTER (a.tag_id = b.tag_id AND a.activated_at::DATE <= last_day(b.month)
                                  AND (a.cancelled_at IS NULL OR a.cancelled_at >= b.month)) = 0
                THEN 'already_cancelled' END AS finding
FROM (SELECT date_trunc('month', reference_date)::DATE AS month, tag_id, subscription_id
      FROM billing_history WHERE is_billable = 1 AND reference_date IS NOT NULL) b
LEFT JOIN activations a ON a.subscription_id = b.subscription_id AND a.activated_at IS NOT NULL
GROUP BY b.month, b.tag_id, b.subscription_id
HAVING finding IS NOT NULL
