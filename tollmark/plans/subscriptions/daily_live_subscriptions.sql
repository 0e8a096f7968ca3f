WITH lives AS (
    SELECT upper(any_value(segment)) AS segment, min(activated_at)::DATE AS first_day,
           if(count(cancelled_at) = count(*), greatest(max(cancelled_at)::DATE, first_day), NULL) AS final_day
    FROM activations LEFT JOIN subscriptions USING (subscription_id)
    WHERE activated_at IS NOT NULL
    GROUP BY subscription_id
)
SELECT segment, day, count(*) FILTER (first_day = day) AS started, count(*) FILTER (final_day = day) AS ended,
       count(*) FILTER (first_day <= day AND (final_day IS NULL OR final_day > day)) AS live
FROM (SELECT *, unnest(generate_series(DATE '2021-10-01', DATE '2024-08-20', INTERVAL 1 DAY))::DATE AS day FROM lives)
GROUP BY ALL
