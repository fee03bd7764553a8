-- uses: rollup_fact
SELECT ebeln, lifnr, vendor_name, netwr, inv_amount,
    round(1000000 * (inv_amount - netwr) / nullif(100 * netwr, 0)) / 100 AS price_dev_pct,
    'Invoice Price Deviation > 5%' AS anomaly_type,
    if(netwr = 0 OR abs(price_dev_pct) > 10, 'HIGH', 'MEDIUM') AS risk_level
FROM rollup_fact WHERE 20 * abs(inv_amount - netwr) > abs(netwr)
