WITH RECURSIVE parents AS (
    SELECT subscription_id, min(parent_subscription_id) AS parent, max(tag_id) AS tag_id FROM activations GROUP BY ALL
), links AS (
    SELECT *, (SELECT max(c.subscription_id) FROM parents c WHERE c.parent = p.subscription_id) AS successor
    FROM parents p
), walks AS (
    SELECT subscription_id, [subscription_id] AS path, successor, tag_id FROM links
    UNION ALL
    SELECT w.subscription_id, list_append(w.path, l.subscription_id), l.successor, l.tag_id
    FROM walks w JOIN links l ON l.subscription_id = w.successor
    WHERE NOT list_contains(w.path, w.successor)
)
SELECT subscription_id, path[-1] AS current_subscription_id, (len(path) - 1)::INT AS replacements,
       ended.tag_id AS current_tag_id
FROM links LEFT JOIN (SELECT * FROM walks WHERE successor IS NULL) ended USING (subscription_id)
