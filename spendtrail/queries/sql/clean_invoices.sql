-- uses: typed_invoices
SELECT *, false AS is_duplicate FROM typed_invoices
WHERE menge > 0 AND row_no IN (SELECT min(row_no) FROM typed_invoices GROUP BY belnr, lifnr)
