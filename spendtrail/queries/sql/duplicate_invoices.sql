-- uses: rollup_fact
SELECT ebeln, lifnr, vendor_name, inv_date, inv_amount,
    inv_date - lag(inv_date) OVER bills AS days_since_last,
    'Potential Duplicate Invoice' AS anomaly_type, 'HIGH' AS risk_level
FROM rollup_fact WHERE lifnr IS NOT NULL AND inv_date IS NOT NULL
WINDOW bills AS (PARTITION BY lifnr, inv_amount ORDER BY inv_date, ebeln, matnr NULLS LAST)
QUALIFY days_since_last <= 30
