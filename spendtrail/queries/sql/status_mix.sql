-- uses: rollup_fact
SELECT lifecycle_status, count(*) AS n_rows, 100 * count(*) / sum(count(*)) OVER () AS pct
FROM rollup_fact GROUP BY lifecycle_status
