-- uses: clean_orders
SELECT ebeln, lifnr, vendor_name, netwr, matkl,
    abs(netwr - avg(netwr) OVER ()) / nullif(stddev_pop(netwr) OVER (), 0) AS z_score,
    'Statistical Outlier PO Value (Z-score > 3)' AS anomaly_type, 'MEDIUM' AS risk_level
FROM clean_orders QUALIFY z_score > 3
