-- uses: tag_lines
SELECT * FROM tag_lines WHERE year = 2024 AND month = 7
