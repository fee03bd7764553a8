-- uses: live_items
WITH RECURSIVE descent(matnr, root_matnr, depth) AS (
    SELECT matnr, matnr, 0 FROM mara WHERE (bismt IN (SELECT matnr FROM mara)) IS NOT TRUE
    UNION ALL
    SELECT mara.matnr, root_matnr, depth + 1 FROM descent JOIN mara ON bismt = descent.matnr
)
SELECT matnr, root_matnr, depth, root_matnr IS NULL AS in_loop, coalesce(spend, 0) AS own_spend,
    if(in_loop, NULL, sum(coalesce(spend, 0)) OVER (PARTITION BY root_matnr)) AS lineage_spend
FROM mara
LEFT JOIN descent USING (matnr)
LEFT JOIN (SELECT matnr, sum(netwr) AS spend FROM live_items GROUP BY matnr) USING (matnr)
