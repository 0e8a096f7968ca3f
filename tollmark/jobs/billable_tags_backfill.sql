-- uses: tag_lines
SELECT year, month, strftime(last_day(make_date(year, month, 1)) - 1, '%Y%m%d') || '_active_inactive' AS prefix,
       count(*) AS tags, count(*) FILTER (campaign_code = 'migrated') AS migrated_tags,
       sum(remuneration) AS remuneration
FROM tag_lines
WHERE month BETWEEN 1 AND 12 AND (year BETWEEN 2000 AND 2023 OR year = 2024 AND month <= 8)
GROUP BY year, month
