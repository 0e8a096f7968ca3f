-- uses: dated_funnels
SELECT * EXCLUDE (run_date) FROM dated_funnels WHERE run_date = DATE '2024-08-21'
