-- uses: parcel_tags
WITH placed AS (
    SELECT * FROM tag_orders WHERE status IN (3, 6) AND ordered_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_number ORDER BY ordered_at, channel) = 1
), labelled AS (
    SELECT *, EXISTS (
        FROM parcel_tags p JOIN activations a ON upper(a.nfc_code) = upper(p.nfc_code)
        WHERE p.order_number = o.order_number
          AND activated_at >= o.ordered_at AND activated_at < o.ordered_at + INTERVAL 30 DAYS) AS activated
    FROM placed o
)
SELECT order_number, activated,
       coalesce(avg(activated::INT) FILTER (ordered_at < DATE '2024-04-01') OVER (PARTITION BY channel),
                avg(activated::INT) FILTER (ordered_at < DATE '2024-04-01') OVER ()) AS baseline
FROM labelled
QUALIFY ordered_at >= DATE '2024-05-01' AND ordered_at < DATE '2024-07-01'
