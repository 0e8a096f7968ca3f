-- uses: parcel_tags
WITH placed AS (
    SELECT * FROM tag_orders WHERE status IN (3, 6) AND ordered_at < DATE '2024-08-21'
    QUALIFY row_number() OVER (PARTITION BY order_number ORDER BY ordered_at, channel) = 1
)
SELECT date_trunc('month', ordered_at)::DATE AS order_month, channel, count(DISTINCT order_number) AS order_count,
       count(DISTINCT order_number) FILTER (shipment_id IS NOT NULL) AS shipped,
       count(DISTINCT order_number) FILTER (delivered_at < DATE '2024-08-21') AS delivered,
       count(DISTINCT order_number) FILTER (activated_at >= ordered_at AND activated_at < DATE '2024-08-21')
           AS activated,
       activated / order_count AS activation_rate
FROM placed
LEFT JOIN parcel_tags p USING (order_number)
LEFT JOIN activations a ON upper(a.nfc_code) = upper(p.nfc_code)
GROUP BY order_month, channel
