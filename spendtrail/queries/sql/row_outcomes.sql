-- uses: typed_orders, typed_requisitions, typed_receipts, typed_invoices
WITH tested(extract_name, row_no, key_1, key_2, deleted, positive) AS (
    SELECT 'order_extract', row_no, ebeln, matnr, coalesce(loekz = 'X', false),
        menge > 0 AND netpr > 0
    FROM typed_orders
    UNION ALL SELECT 'requisition_extract', row_no, banfn, bnfpo, false, true
    FROM typed_requisitions
    UNION ALL SELECT 'receipt_extract', row_no, mblnr, zeile, false, menge > 0 FROM typed_receipts
    UNION ALL SELECT 'invoice_extract', row_no, belnr, lifnr, false, menge > 0 FROM typed_invoices
), ranked AS (
    SELECT *, min(row_no) OVER (PARTITION BY extract_name, key_1, key_2, deleted) AS first_no
    FROM tested
)
SELECT extract_name, row_no,
    CASE
        WHEN deleted THEN 'deleted'
        WHEN row_no > first_no THEN 'repeated'
        WHEN positive THEN 'kept'
        ELSE 'not_positive'
    END AS outcome,
    if(outcome = 'repeated', first_no, NULL) AS first_row_no
FROM ranked
