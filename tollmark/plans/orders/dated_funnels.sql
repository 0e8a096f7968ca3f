-- uses: parcel_tags
WITH runs(run_date, first_day) AS (
    VALUES (DATE '2024-08-01', DATE '2024-01-01'), (DATE '2024-08-21', DATE '2024-02-01')
), holders AS (
    SELECT run_date, upper(nfc_code) AS code, activated_at
    FROM activations JOIN runs ON activated_at < run_date
    QUALIFY row_number() OVER (PARTITION BY run_date, tag_id ORDER BY activated_at DESC, code) = 1
), combinations AS (
    SELECT r.run_date, order_number, campaign_code, ordered_at::DATE AS order_date,
           delivered_at::DATE AS delivery_date, activated_at::DATE AS activation_date, channel, document,
           CASE payment_method_id WHEN 4 THEN 'credit' WHEN 7 THEN 'debit' ELSE 'other' END AS payment_method,
           auto_activation, replaced_subscription_id IS NOT NULL OR sale.is_replacement IS TRUE AS is_replacement
    FROM tag_orders
    JOIN runs r ON ordered_at >= first_day AND ordered_at < run_date
    JOIN parcel_tags p USING (order_number)
    LEFT JOIN holders h ON h.run_date = r.run_date AND h.code = upper(p.nfc_code)
    WHERE status IN (3, 6) AND campaign_code ILIKE '%BankOfferLifetime%' AND origin_id IN (17, 18, 32, 33, 34, 35)
    QUALIFY row_number() OVER (
        PARTITION BY r.run_date, order_number
        ORDER BY activation_date, campaign_code, order_date, delivery_date, channel, document, payment_method,
                 auto_activation, is_replacement) = 1
)
SELECT row_number() OVER (PARTITION BY run_date ORDER BY order_number) AS seq, *, is_replacement AS freight_exempt
FROM combinations
