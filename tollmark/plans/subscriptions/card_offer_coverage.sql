-- uses: activation_base
WITH owned AS (
    SELECT a.customer_id, card_id, card_source, card_bin, registered_at
    FROM activation_base a JOIN payment_cards c ON ltrim(c.customer_ref, '0') = a.document
    WHERE card_source = 'token' AND gateway_status = 'Approved'
    UNION ALL
    SELECT customer_id, card_id, card_source, card_bin, registered_at FROM payment_cards WHERE card_source = 'stored'
)
SELECT a.customer_id, card_id, card_source, card_bin,
       EXISTS (FROM offer_criteria WHERE offer_id = 315 AND kind = 'Bin' AND value = card_bin) AS in_offer
FROM activation_base a LEFT JOIN owned o ON o.customer_id = a.customer_id AND registered_at < DATE '2024-08-21'
WHERE a.customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY a.customer_id ORDER BY card_source = 'token' DESC, card_id DESC) = 1
