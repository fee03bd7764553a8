-- uses: typed_orders, typed_requisitions, typed_receipts, typed_invoices, extract_fields
WITH keys(table_name, parts) AS (
    SELECT 'order_extract', [ebeln, matnr] FROM typed_orders
    UNION ALL SELECT 'requisition_extract', [banfn, bnfpo] FROM typed_requisitions
    UNION ALL SELECT 'receipt_extract', [mblnr, mjahr::TEXT, zeile] FROM typed_receipts
    UNION ALL SELECT 'invoice_extract', [belnr, lifnr] FROM typed_invoices
    UNION ALL SELECT 'lfa1', [lifnr] FROM lfa1
    UNION ALL SELECT 'mara', [matnr] FROM mara
    UNION ALL SELECT 'eban', [banfn, bnfpo] FROM eban
    UNION ALL SELECT 'ekko', [ebeln] FROM ekko
    UNION ALL SELECT 'ekpo', [ebeln, ebelp] FROM ekpo
    UNION ALL SELECT 'mseg', [mblnr, mjahr::TEXT, zeile] FROM mseg
    UNION ALL SELECT 'rbkp', [belnr, gjahr::TEXT] FROM rbkp
    UNION ALL SELECT 'rseg', [belnr, gjahr::TEXT, buzei] FROM rseg
), texts(table_name, column_name, value) AS (
    SELECT extract_name, column_name, typed FROM extract_fields
    UNION ALL SELECT 'lfa1', * FROM (UNPIVOT (SELECT COLUMNS(*)::TEXT FROM lfa1) ON COLUMNS(*))
    UNION ALL SELECT 'mara', * FROM (UNPIVOT (SELECT COLUMNS(*)::TEXT FROM mara) ON COLUMNS(*))
    UNION ALL SELECT 'eban', * FROM (UNPIVOT (SELECT COLUMNS(*)::TEXT FROM eban) ON COLUMNS(*))
    UNION ALL SELECT 'ekko', * FROM (UNPIVOT (SELECT COLUMNS(*)::TEXT FROM ekko) ON COLUMNS(*))
    UNION ALL SELECT 'ekpo', * FROM (UNPIVOT (SELECT COLUMNS(*)::TEXT FROM ekpo) ON COLUMNS(*))
    UNION ALL SELECT 'mseg', * FROM (UNPIVOT (SELECT COLUMNS(*)::TEXT FROM mseg) ON COLUMNS(*))
    UNION ALL SELECT 'rbkp', * FROM (UNPIVOT (SELECT COLUMNS(*)::TEXT FROM rbkp) ON COLUMNS(*))
    UNION ALL SELECT 'rseg', * FROM (UNPIVOT (SELECT COLUMNS(*)::TEXT FROM rseg) ON COLUMNS(*))
), widths AS (
    SELECT width, unnest(split(names, ' ')) AS column_name FROM (VALUES
        (1, 'bstyp elikz loekz loevm mbrsh rbstat repos sperr statu webre'),
        (2, 'mwskz'),
        (3, 'bwart ekgrp inco1 land1 meins'),
        (4, 'bsart bukrs buzei ekorg ktokk lgort mtart werks zeile zterm'),
        (5, 'bnfpo ebelp waers'),
        (9, 'matkl'),
        (10, 'banfn belnr charg ebeln infnr lifnr mblnr stblg'),
        (12, 'afnam'),
        (16, 'telf1'),
        (18, 'bismt matnr'),
        (25, 'ort01'),
        (28, 'inco2'),
        (30, 'stras'),
        (40, 'maktx name1 txz01 vendor_name')
    ) declared(width, names)
)
SELECT table_name, if(list_count(parts) < len(parts), 'null_key', 'repeated_key') AS rule,
    NULL::TEXT AS column_name,
    array_to_string([coalesce(part, '') FOR part IN parts], '/') AS value, count(*) AS n_rows
FROM keys GROUP BY table_name, parts HAVING rule = 'null_key' OR n_rows > 1
UNION ALL
SELECT table_name, 'too_long', column_name, value, count(*)
FROM texts JOIN widths USING (column_name) WHERE length(value) > width GROUP BY ALL
