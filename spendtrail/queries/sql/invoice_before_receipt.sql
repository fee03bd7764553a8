-- uses: rollup_fact
SELECT ebeln, lifnr, vendor_name, gr_date, inv_date, inv_amount, gr_date - inv_date AS days_early,
    'Invoice Posted Before GR' AS anomaly_type, 'HIGH' AS risk_level
FROM rollup_fact WHERE days_early > 0
