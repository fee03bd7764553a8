-- uses: typed_orders
SELECT * REPLACE (
        coalesce(vendor_name, 'Unknown Vendor') AS vendor_name,
        coalesce(matkl, 'General') AS matkl
    ),
    menge::DECIMAL(23, 3) * netpr AS netwr_recalc,
    abs(netwr - netwr_recalc) / netwr_recalc AS variance_from_original
FROM typed_orders
WHERE menge > 0 AND netpr > 0 AND row_no IN (
    SELECT min(row_no) FROM typed_orders WHERE loekz IS DISTINCT FROM 'X' GROUP BY ebeln, matnr
)
