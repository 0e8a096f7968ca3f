WITH tags AS (
    SELECT year, month, count(*) AS tags, sum(remuneration) AS remuneration
    FROM (SELECT * FROM billing_history WHERE is_billable = 1
          QUALIFY row_number() OVER (
              PARTITION BY year, month, tag_id ORDER BY order_date DESC NULLS FIRST, remuneration) = 1)
    GROUP BY ALL
), replacements AS (
    SELECT year, month, count(DISTINCT order_number) AS paid
    FROM replacement_history WHERE outcome = 'OK' GROUP BY ALL
), months AS (
    SELECT year, month, coalesce(tags, 0) AS billable_tags, coalesce(remuneration, 0) AS tag_remuneration,
           coalesce(paid, 0) AS paid_replacements, (8 * paid_replacements)::DECIMAL(38, 2) AS replacement_amount,
           tag_remuneration + replacement_amount AS total_due
    FROM tags FULL JOIN replacements USING (year, month)
    WHERE year IS NOT NULL AND month IS NOT NULL
)
SELECT *, (SELECT sum(total_due) FROM months e WHERE e.year = m.year AND e.month <= m.month) AS year_to_date
FROM months m
