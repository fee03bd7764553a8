-- uses: invoice_lines
SELECT ebeln, ebelp, menge, netpr, gr_qty, inv_qty, inv_amount,
    CASE
        WHEN gr_qty IS NULL THEN 'no_receipt'
        WHEN inv_qty IS NULL THEN 'no_invoice'
        WHEN 10 * abs(inv_qty - gr_qty) > abs(gr_qty) THEN 'quantity_mismatch'
        WHEN 20 * abs(inv_amount - inv_qty * netpr) <= abs(inv_qty * netpr) THEN 'matched'
        ELSE 'price_mismatch'
    END AS verdict
FROM ekpo
LEFT JOIN (
    SELECT ebeln, ebelp, coalesce(sum(menge), 0) AS gr_qty
    FROM mseg WHERE bwart = '101' GROUP BY ALL
) USING (ebeln, ebelp)
LEFT JOIN (
    SELECT ebeln, ebelp, coalesce(sum(menge), 0) AS inv_qty, coalesce(sum(dmbtr), 0) AS inv_amount
    FROM invoice_lines WHERE rbstat IS DISTINCT FROM 'R' GROUP BY ALL
) USING (ebeln, ebelp)
