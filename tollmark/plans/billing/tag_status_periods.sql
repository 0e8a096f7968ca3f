WITH months AS (
    SELECT tag_id, date_trunc('month', reference_date)::DATE AS seen, lower(tag_status) AS status, plan
    FROM billing_history WHERE tag_id IS NOT NULL AND reference_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tag_id, seen ORDER BY order_date DESC NULLS FIRST, status, plan) = 1
), runs AS (
    SELECT *, max(seen) OVER (PARTITION BY tag_id) AS last_seen,
           year(seen) * 12 + month(seen) - row_number() OVER (PARTITION BY tag_id, status, plan ORDER BY seen) AS run
    FROM months
)
SELECT tag_id, min(seen) AS first_month, max(seen) AS last_month, count(*)::INT AS months, status, plan,
       bool_or(seen = last_seen) AS is_latest
FROM runs
GROUP BY tag_id, status, plan, run
