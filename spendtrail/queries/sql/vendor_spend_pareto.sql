-- uses: live_items
SELECT matkl, lifnr, spend, row_number() OVER ranked AS spend_rank,
    100 * spend / sum(spend) OVER whole AS spend_pct,
    100 * sum(spend) OVER ranked / sum(spend) OVER whole AS cumulative_pct,
    100 * spend > 40 * sum(spend) OVER whole AS over_limit
FROM (SELECT matkl, lifnr, sum(netwr) AS spend FROM live_items GROUP BY ALL)
WHERE lifnr IS NOT NULL AND spend > 0
WINDOW whole AS (PARTITION BY matkl), ranked AS (PARTITION BY matkl ORDER BY spend DESC, lifnr)
