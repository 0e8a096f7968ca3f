-- uses: dated_funnels
WITH earlier AS (
    SELECT * EXCLUDE (seq, run_date) FROM dated_funnels WHERE run_date = DATE '2024-08-01'
), later AS (
    SELECT * EXCLUDE (seq, run_date) FROM dated_funnels WHERE run_date = DATE '2024-08-21'
)
SELECT order_number,
       CASE WHEN o.order_number IS NULL THEN 'added' WHEN n.order_number IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       o.delivery_date AS old_delivery_date, n.delivery_date AS new_delivery_date,
       o.activation_date AS old_activation_date, n.activation_date AS new_activation_date
FROM (FROM earlier EXCEPT FROM later) o FULL JOIN (FROM later EXCEPT FROM earlier) n USING (order_number)
