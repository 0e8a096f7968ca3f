-- uses: billable_tags
SELECT card_bin, count(*) AS tags, coalesce(sum(remuneration), 0) AS remuneration
FROM billable_tags
WHERE NOT EXISTS (FROM offer_criteria WHERE offer_id = 315 AND kind = 'Bin' AND value = card_bin)
GROUP BY card_bin
