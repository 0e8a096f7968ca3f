WITH variants AS (
    SELECT *, count(*) AS copies, translate(coalesce(document, sale.document), '.-', '') AS digits
    FROM tag_orders GROUP BY ALL
)
SELECT order_number, sum(copies)::BIGINT AS row_count,
       if(count(*) > 1, 'conflicting_rows', min(CASE
           WHEN ordered_at IS NULL THEN 'no_order_time'
           WHEN digits IS NULL OR ltrim(digits, '0') = '' OR NOT regexp_full_match(digits, '[0-9]{11}')
               THEN 'bad_document'
           WHEN amount_cents < 0 THEN 'negative_amount'
           WHEN replaced_subscription_id IS NOT NULL
               AND replaced_subscription_id NOT IN (SELECT subscription_id FROM subscriptions)
               THEN 'unknown_subscription'
           ELSE 'valid' END)) AS verdict
FROM variants
GROUP BY order_number
