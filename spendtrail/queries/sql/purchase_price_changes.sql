-- uses: live_items
SELECT *, 100 * (netpr - previous_netpr) / previous_netpr AS change_pct
FROM (
    SELECT ebeln, ebelp, lifnr, matnr, bedat, netpr,
        lag(bedat) OVER purchases AS previous_bedat, lag(netpr) OVER purchases AS previous_netpr
    FROM live_items WHERE netpr > 0 AND lifnr NOTNULL AND matnr NOTNULL AND bedat NOTNULL
    WINDOW purchases AS (PARTITION BY lifnr, matnr ORDER BY bedat, ebeln, ebelp)
)
WHERE 20 * abs(netpr - previous_netpr) > previous_netpr
