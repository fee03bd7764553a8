-- uses: clean_orders
SELECT *, 'Vendor Concentration Risk' AS anomaly_type, 'HIGH' AS risk_level
FROM (
    SELECT lifnr, vendor_name, spend AS netwr,
        10000 * spend / nullif(100 * sum(spend) OVER (), 0) AS spend_pct
    FROM (SELECT lifnr, vendor_name, sum(netwr) AS spend FROM clean_orders GROUP BY ALL)
)
WHERE lifnr IS NOT NULL AND spend_pct > 40
