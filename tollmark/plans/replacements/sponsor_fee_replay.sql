WITH RECURSIVE booked AS (
    SELECT order_number, min(root_subscription_id) AS root, min(order_date) AS day,
           if(bool_or(outcome = 'OK'), 8, 0) AS booked_fee,
           row_number() OVER (PARTITION BY root ORDER BY day, order_number) AS turn
    FROM replacement_history WHERE order_date IS NOT NULL AND outcome IN ('OK', 'repeat')
    GROUP BY order_number
), replay AS (
    SELECT *, {'number': order_number, 'day': day} AS paid FROM booked WHERE turn = 1 OR root IS NULL
    UNION ALL
    SELECT b.*, if(r.paid.day >= b.day - INTERVAL 12 MONTHS, r.paid, {'number': b.order_number, 'day': b.day})
    FROM replay r JOIN booked b ON b.root = r.root AND b.turn = r.turn + 1
)
SELECT order_number, root AS root_subscription_id, day AS order_date, booked_fee,
       if(paid.number = order_number, 8, 0) AS replayed_fee, nullif(paid.number, order_number) AS blocked_by,
       replayed_fee - booked_fee AS adjustment
FROM replay
