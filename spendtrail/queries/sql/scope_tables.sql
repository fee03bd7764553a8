WITH items AS (
    SELECT ebeln, ebelp, matnr, lifnr FROM ekpo JOIN ekko USING (ebeln)
    WHERE werks = 'W111' AND bukrs = '1100' AND ekorg = 'B110' AND bedat >= DATE '2024-12-31'
), lines AS (
    FROM rseg SEMI JOIN items USING (ebeln, ebelp)
), invoices AS (
    FROM rbkp SEMI JOIN lines USING (belnr, gjahr)
)
SELECT 'rseg' AS table_name, belnr AS key_1, gjahr::VARCHAR AS key_2, buzei AS key_3 FROM lines
UNION ALL SELECT 'rbkp', belnr, gjahr::VARCHAR, NULL FROM invoices
UNION ALL SELECT 'ekpo', ebeln, ebelp, NULL FROM items
UNION ALL SELECT DISTINCT 'ekko', ebeln, NULL, NULL FROM items
UNION ALL SELECT 'eban', banfn, bnfpo, NULL FROM eban SEMI JOIN items USING (ebeln, ebelp)
UNION ALL SELECT 'mseg', mblnr, mjahr::VARCHAR, zeile FROM mseg SEMI JOIN items USING (ebeln, ebelp)
UNION ALL SELECT 'mara', matnr, NULL, NULL FROM mara SEMI JOIN items USING (matnr)
UNION ALL SELECT 'lfa1', lifnr, NULL, NULL FROM lfa1
WHERE lifnr IN (SELECT lifnr FROM items UNION SELECT lifnr FROM invoices)
