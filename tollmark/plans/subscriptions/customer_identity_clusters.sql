WITH RECURSIVE holdings AS (
    SELECT DISTINCT customer_id, nullif(ltrim(translate(document, '.-', ''), '0'), '') AS document
    FROM activations WHERE customer_id IS NOT NULL
), reached AS (
    SELECT customer_id, customer_id AS other FROM holdings
    UNION
    SELECT r.customer_id, b.customer_id
    FROM reached r JOIN holdings a ON a.customer_id = r.other JOIN holdings b USING (document)
)
SELECT r.customer_id, min(other) AS cluster_id, count(DISTINCT other) AS cluster_customers,
       count(DISTINCT document) AS cluster_documents
FROM reached r JOIN holdings h ON h.customer_id = r.other
GROUP BY r.customer_id
