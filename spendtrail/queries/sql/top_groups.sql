-- uses: spend_by_group
SELECT matkl, total_spend / 1e6 AS spend_millions
FROM spend_by_group ORDER BY total_spend DESC, matkl LIMIT 6
