-- uses: replacement_eligibility
WITH pool AS (
    SELECT order_number, order_date, root_subscription_id, reason FROM replacement_eligibility
    UNION ALL
    SELECT order_number, order_date, root_subscription_id, outcome FROM replacement_history
    WHERE (year = 2024 AND month = 8) IS NOT TRUE AND outcome IS NOT NULL
), verdicts AS (
    SELECT order_number, reason AS verdict, reason = 'OK' AND EXISTS (
        FROM pool e
        WHERE e.reason = 'OK' AND e.root_subscription_id = p.root_subscription_id
          AND e.order_number < p.order_number AND e.order_date >= p.order_date - INTERVAL 12 MONTHS) AS is_repeat
    FROM pool p
)
SELECT DISTINCT order_number, order_date, is_free, replaced_subscription_id, new_subscription_id, origin,
       root_subscription_id, card_bin, reason,
       CASE WHEN is_repeat THEN 0 WHEN verdict = 'OK' THEN 8 END AS sponsor_fee,
       if(is_repeat, 'repeat', verdict) AS outcome
FROM replacement_eligibility JOIN verdicts USING (order_number)
