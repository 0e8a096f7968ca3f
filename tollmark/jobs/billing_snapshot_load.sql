WITH checked AS (
    SELECT *, CASE WHEN year IS NULL OR month IS NULL OR reference_date IS NULL THEN 'no_period'
                   WHEN year(reference_date) <> year OR month(reference_date) <> month THEN 'wrong_period'
                   WHEN tag_id IS NULL THEN 'no_tag' END AS defect,
           row_number() OVER (PARTITION BY year, month, tag_id, defect
                              ORDER BY order_date DESC NULLS FIRST, remuneration DESC NULLS LAST) AS place
    FROM billing_history
)
SELECT year, month, coalesce(defect, if(place = 1, 'loaded', 'duplicate')) AS verdict,
       count(*) AS row_count, sum(remuneration) AS remuneration
FROM checked
GROUP BY ALL
