-- uses: typed_invoices
SELECT row_no, belnr, lifnr, ebeln, bldat, dmbtr,
    row_no > min(row_no) OVER (PARTITION BY belnr, lifnr) AS is_duplicate
FROM typed_invoices
