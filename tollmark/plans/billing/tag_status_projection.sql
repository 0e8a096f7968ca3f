WITH RECURSIVE months AS (
    SELECT tag_id, date_trunc('month', reference_date)::DATE AS seen, min(lower(tag_status)) AS status
    FROM billing_history
    WHERE tag_id IS NOT NULL AND tag_status IS NOT NULL AND reference_date < DATE '2024-09-01'
    GROUP BY ALL
), observed AS (
    SELECT a.status, b.status AS next_status, count(*) / sum(count(*)) OVER (PARTITION BY a.status) AS chance
    FROM months a JOIN months b ON a.tag_id = b.tag_id AND b.seen = a.seen + INTERVAL 1 MONTH
    GROUP BY a.status, b.status
), chances AS (
    SELECT * FROM observed
    UNION ALL
    SELECT DISTINCT status, status, if(status IN (SELECT status FROM observed), 0, 1) FROM months
), mix AS (
    SELECT 0 AS months_ahead, status, (count(*) FILTER (seen = DATE '2024-08-01'))::DOUBLE AS expected_tags
    FROM months GROUP BY status
    UNION ALL
    SELECT months_ahead + 1, next_status, sum(expected_tags * chance)
    FROM mix JOIN chances USING (status) WHERE months_ahead < 12 GROUP BY ALL
)
SELECT * FROM mix
