-- uses: billable_tags
SELECT * FROM billable_tags
