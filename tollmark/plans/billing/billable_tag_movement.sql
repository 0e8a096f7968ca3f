WITH tags AS (
    SELECT list(DISTINCT date_trunc('month', reference_date)::TIMESTAMP) AS months
    FROM billing_history WHERE is_billable = 1 AND tag_id IS NOT NULL AND reference_date IS NOT NULL
    GROUP BY tag_id
), calendar AS (
    SELECT unnest(generate_series(min(list_min(months)), max(list_max(months)), INTERVAL 1 MONTH)) AS month FROM tags
), states AS (
    SELECT month, list_contains(months, month) AS is_billed, list_min(months) = month AS is_new,
           list_contains(months, month - INTERVAL 1 MONTH) AS was_billed
    FROM calendar JOIN tags ON list_min(months) <= month
)
SELECT month::DATE AS month, count(*) FILTER (is_billed) AS billable_tags, count(*) FILTER (is_new) AS new_tags,
       count(*) FILTER (is_billed AND was_billed) AS retained_tags,
       count(*) FILTER (is_billed AND NOT was_billed AND NOT is_new) AS returning_tags,
       count(*) FILTER (was_billed AND NOT is_billed) AS lost_tags
FROM states
GROUP BY ALL
