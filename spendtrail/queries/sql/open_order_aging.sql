-- uses: live_items
SELECT ebeln AS po_number, lifnr AS vendor_number, name1 AS vendor_name, matnr AS material,
    txz01 AS description, eindt AS expected_delivery, DATE '2025-12-31' - eindt AS days_overdue,
    menge AS ordered_qty, netwr AS po_value,
    CASE
        WHEN days_overdue > 60 THEN 'CRITICAL (>60 days)'
        WHEN days_overdue > 30 THEN 'HIGH (31-60 days)'
        WHEN days_overdue > 0 THEN 'MEDIUM (1-30 days)'
        ELSE 'Not Yet Due'
    END AS aging_bucket
FROM live_items JOIN lfa1 USING (lifnr)
ANTI JOIN (FROM mseg WHERE bwart = '101') USING (ebeln)
WHERE elikz IS DISTINCT FROM 'X'
