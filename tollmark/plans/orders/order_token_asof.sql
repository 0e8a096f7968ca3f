WITH buyers AS (
    SELECT DISTINCT order_number, ordered_at::DATE AS order_date,
           ltrim(coalesce(document, translate(sale.document, '.-', '')), '0') AS document
    FROM tag_orders
)
SELECT b.*, card_id, card_bin, registered_at
FROM buyers b
LEFT JOIN (SELECT * FROM payment_cards WHERE card_source = 'token' AND gateway_status = 'Approved')
    ON ltrim(customer_ref, '0') = document AND registered_at <= order_date
QUALIFY row_number() OVER (PARTITION BY order_number, order_date, document ORDER BY card_id DESC) = 1
