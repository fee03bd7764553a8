-- uses: duplicate_invoices, price_deviations, quantity_mismatches, maverick_orders
-- uses: vendor_concentration, invoice_before_receipt, zscore_outliers
SELECT anomaly_type, risk_level, * EXCLUDE (anomaly_type, risk_level)
FROM (
    FROM duplicate_invoices
    UNION ALL BY NAME FROM price_deviations
    UNION ALL BY NAME FROM quantity_mismatches
    UNION ALL BY NAME FROM maverick_orders
    UNION ALL BY NAME FROM vendor_concentration
    UNION ALL BY NAME FROM invoice_before_receipt
    UNION ALL BY NAME FROM zscore_outliers
)
