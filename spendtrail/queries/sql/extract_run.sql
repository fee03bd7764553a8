-- uses: invoice_lines
SELECT 'order_extract' AS extract_name, count(*) AS n_rows, coalesce(sum(netwr), 0) AS total_amount,
    count(*) FILTER (ekko.loekz = 'X' OR ekpo.loekz = 'X') AS n_flagged
FROM ekpo JOIN ekko USING (ebeln)
UNION ALL
SELECT 'requisition_extract', count(*), NULL, NULL FROM eban
UNION ALL
SELECT 'receipt_extract', count(*), coalesce(sum(dmbtr), 0), count(*) FILTER (budat <= eindt)
FROM mseg LEFT JOIN ekpo USING (ebeln, ebelp) WHERE bwart = '101'
UNION ALL
SELECT 'invoice_extract', count(*), coalesce(sum(dmbtr), 0), count(*) FILTER (rbstat = 'B')
FROM invoice_lines WHERE rbstat IN ('A', 'B')
