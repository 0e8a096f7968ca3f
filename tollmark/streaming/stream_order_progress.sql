-- uses: parcel_tags
WITH placed AS (
    SELECT order_number, min(ordered_at) AS ordered_at
    FROM tag_orders WHERE status IN (3, 6) AND ordered_at IS NOT NULL GROUP BY ALL
)
SELECT order_number, ordered_at, min(p.delivered_at) AS delivered_at, min(a.activated_at) AS activated_at,
       CASE WHEN count(a.activated_at) > 0 THEN 'activated' WHEN count(p.delivered_at) > 0 THEN 'delivered'
            WHEN count(shipment_id) > 0 THEN 'shipped' WHEN count(integration_id) > 0 THEN 'handed_off'
            ELSE 'ordered' END AS stage
FROM placed
LEFT JOIN parcel_tags p USING (order_number)
LEFT JOIN activations a ON upper(a.nfc_code) = upper(p.nfc_code) AND a.activated_at >= ordered_at
GROUP BY order_number, ordered_at
