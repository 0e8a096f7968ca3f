-- uses: replacement_billing
WITH booked AS (
    SELECT order_number FROM replacement_history WHERE year = 2024 AND month = 8 AND outcome = 'OK'
), due AS (
    SELECT order_number FROM replacement_billing WHERE outcome = 'OK'
)
SELECT order_number, 8 AS booked_fee, 0 AS current_fee, -8 AS adjustment FROM (FROM booked EXCEPT FROM due)
UNION ALL
SELECT order_number, 0, 8, 8 FROM (FROM due EXCEPT FROM booked)
