WITH holders AS (
    SELECT ltrim(customer_ref, '0') AS document, count(*) AS attempts,
           count(*) FILTER (gateway_status = 'Approved') AS approvals,
           max(card_id) FILTER (gateway_status = 'Approved') AS card_id
    FROM payment_cards WHERE card_source = 'token' AND customer_ref IS NOT NULL
    GROUP BY ALL
)
SELECT holders.*, card_bin,
       EXISTS (FROM offer_criteria WHERE offer_id = 315 AND kind = 'Bin' AND value = card_bin) AS in_offer
FROM holders LEFT JOIN payment_cards USING (card_id)
