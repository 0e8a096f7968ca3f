-- uses: activation_base, replacement_orders
WITH links AS (
    SELECT DISTINCT customer_id, document FROM activation_base
), tokens AS (
    SELECT order_number, max(card_id) AS card_id
    FROM replacement_orders o
    JOIN links buyer ON buyer.document = o.document
    JOIN links held ON held.customer_id = buyer.customer_id
    JOIN payment_cards ON ltrim(customer_ref, '0') = held.document AND registered_at <= order_date
    WHERE card_source = 'token' AND gateway_status = 'Approved'
    GROUP BY order_number, o.document
), older AS (
    SELECT order_number, max(card_id) AS card_id
    FROM replacement_orders JOIN links USING (document) JOIN payment_cards USING (customer_id)
    WHERE card_source = 'stored' AND registered_at <= order_date
    GROUP BY order_number, document
)
SELECT DISTINCT order_number, card_bin
FROM (SELECT * FROM tokens UNION ALL SELECT * FROM older ANTI JOIN tokens USING (order_number))
JOIN payment_cards USING (card_id)
