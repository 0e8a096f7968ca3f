WITH lives AS (
    SELECT plan, coalesce(cancelled_at < DATE '2024-08-21', false) AS has_ended,
           (if(has_ended, cancelled_at::DATE, DATE '2024-08-21') - activated_at::DATE)::INT AS days
    FROM activations WHERE activated_at < DATE '2024-08-21'
    QUALIFY row_number() OVER (PARTITION BY subscription_id ORDER BY activated_at, plan, cancelled_at) = 1
), steps AS (
    SELECT e.plan, e.days AS duration_days, count(*) AS at_risk,
           count(*) FILTER (l.has_ended AND l.days = e.days) AS ended
    FROM (SELECT DISTINCT plan, days FROM lives WHERE has_ended AND days >= 0) e
    JOIN lives l ON l.plan IS NOT DISTINCT FROM e.plan AND l.days >= e.days
    GROUP BY e.plan, e.days
)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY plan ORDER BY duration_days) AS survival FROM steps
