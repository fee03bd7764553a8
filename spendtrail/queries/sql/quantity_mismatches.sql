-- uses: rollup_fact
SELECT ebeln, lifnr, vendor_name, matnr, menge, gr_qty,
    round(10000000 * abs(gr_qty - menge) / (1000 * menge)) / 100 AS gr_qty_diff_pct,
    'GR/IR Quantity Mismatch > 10%' AS anomaly_type,
    if(gr_qty_diff_pct > 25, 'HIGH', 'MEDIUM') AS risk_level
FROM rollup_fact WHERE 10 * abs(gr_qty - menge) > menge
