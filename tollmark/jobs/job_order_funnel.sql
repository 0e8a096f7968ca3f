-- uses: order_funnel
SELECT * FROM order_funnel
