-- uses: typed_receipts
SELECT * FROM typed_receipts
WHERE menge > 0 AND row_no IN (SELECT min(row_no) FROM typed_receipts GROUP BY mblnr, zeile)
