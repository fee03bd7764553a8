-- uses: three_way_match
SELECT bukrs, strftime(budat, '%Y-%m') AS year_month, count(*) AS n_invoices,
    count(*) FILTER (all_match AND rbstat IS DISTINCT FROM 'B') AS n_matched,
    count(*) FILTER (rbstat = 'B') AS n_blocked,
    100 * n_matched / n_invoices AS match_pct,
    100 * n_blocked / n_invoices AS blocked_pct,
    match_pct >= 95 AND blocked_pct <= 5 AS meets_targets
FROM rbkp
LEFT JOIN (
    SELECT belnr, gjahr, bool_and(verdict IS NOT DISTINCT FROM 'matched') AS all_match
    FROM rseg LEFT JOIN three_way_match USING (ebeln, ebelp) GROUP BY ALL
) USING (belnr, gjahr)
WHERE rbstat IS DISTINCT FROM 'R' GROUP BY bukrs, year_month
