-- uses: rollup_fact
SELECT ebeln, lifnr, vendor_name, bedat, netwr, matkl,
    'Maverick Buying — No PR Found' AS anomaly_type, 'MEDIUM' AS risk_level
FROM rollup_fact WHERE pr_date IS NULL
