-- uses: invoice_lines
SELECT ebeln AS po_number, ekko.lifnr AS vendor, name1 AS vendor_name, matnr AS material,
    budat AS gr_posting_date, dmbtr AS gr_amount, DATE '2025-12-31' - budat AS days_uncleared,
    'No Invoice Posted' AS clearing_issue,
    EXISTS (FROM invoice_lines WHERE ebeln = mseg.ebeln AND rbstat = 'B') AS has_blocked_invoice
FROM mseg JOIN ekko USING (ebeln) JOIN lfa1 ON lfa1.lifnr = ekko.lifnr
ANTI JOIN (FROM invoice_lines WHERE rbstat = 'A') USING (ebeln)
WHERE bwart = '101' AND days_uncleared > 30
