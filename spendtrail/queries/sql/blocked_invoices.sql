SELECT belnr AS invoice_number, lifnr AS vendor_number, name1 AS vendor_name, bldat AS invoice_date,
    rbkp.dmbtr AS invoice_amount, netwr AS po_value,
    round(1000000 * (invoice_amount - netwr)::DECIMAL(38, 2) / nullif(100 * netwr, 0)) / 100
        AS price_variance_pct,
    DATE '2025-12-31' - budat AS days_blocked,
    CASE
        WHEN netwr > 0 AND 10 * abs(invoice_amount - netwr) > netwr THEN 'Price > 10% Variance'
        WHEN netwr > 0 AND 20 * abs(invoice_amount - netwr) > netwr THEN 'Price > 5% Variance'
        ELSE 'Quantity Mismatch / Other'
    END AS block_reason
FROM rseg JOIN rbkp USING (belnr, gjahr) JOIN lfa1 USING (lifnr) JOIN ekpo USING (ebeln, ebelp)
WHERE rbstat = 'B'
