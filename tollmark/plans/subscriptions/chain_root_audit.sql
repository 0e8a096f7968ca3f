WITH RECURSIVE links AS (
    SELECT subscription_id, min(parent_subscription_id) AS parent, min(root_subscription_id) AS recorded_root
    FROM activations GROUP BY ALL
), walks AS (
    SELECT subscription_id, recorded_root, [subscription_id] AS path, parent FROM links
    UNION ALL
    SELECT w.subscription_id, w.recorded_root, list_append(w.path, l.subscription_id), l.parent
    FROM walks w JOIN links l ON l.subscription_id = w.parent
    WHERE NOT list_contains(w.path, w.parent)
), longest AS (
    SELECT * FROM walks QUALIFY row_number() OVER (PARTITION BY subscription_id ORDER BY len(path) DESC) = 1
)
SELECT subscription_id, recorded_root, if(parent IS NULL, path[-1], NULL) AS true_root,
       if(parent IS NULL, len(path) - 1, NULL)::INT AS depth,
       CASE WHEN list_contains(path, parent) THEN 'cycle'
            WHEN parent IS NOT NULL THEN 'broken'
            WHEN recorded_root IS NULL THEN 'missing_root'
            WHEN recorded_root <> path[-1] THEN 'wrong_root' END AS finding
FROM longest
WHERE finding IS NOT NULL
