SELECT * EXCLUDE (recorded), 1 AS rn
FROM (
    SELECT year, month, if(campaign_code ILIKE '%BankOffer%', campaign_code, 'migrated') AS campaign_code,
           card_bin, tag_id, if(order_date < DATE '2021-10-01', DATE '2021-10-01', order_date) AS order_date,
           activation_date, plan, tag_status,
           if(last_transaction_date < activation_date, activation_date, last_transaction_date)
               AS last_transaction_date,
           channel, remuneration, document, billing_history.order_date AS recorded
    FROM billing_history
    WHERE is_billable = 1
)
QUALIFY row_number() OVER (
    PARTITION BY year, month, tag_id
    ORDER BY recorded DESC NULLS FIRST, campaign_code, card_bin, order_date, activation_date, plan, tag_status,
             last_transaction_date, channel, remuneration, document) = 1
