SELECT ekko.lifnr,
    count(*) FILTER (bwart = '101') AS n_receipts,
    count(*) FILTER (bwart = '122') AS n_returns,
    coalesce(sum(dmbtr) FILTER (bwart = '101'), 0) - coalesce(sum(dmbtr) FILTER (bwart = '102'), 0)
        AS received,
    coalesce(sum(dmbtr) FILTER (bwart = '122'), 0) AS returned,
    if(received > 0, 100 * returned / received, NULL) AS return_pct
FROM mseg JOIN ekko USING (ebeln)
WHERE bwart IN ('101', '102', '122') AND ekko.lifnr IS NOT NULL GROUP BY ekko.lifnr
