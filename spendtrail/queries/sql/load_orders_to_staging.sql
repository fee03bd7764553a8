-- uses: clean_orders
WITH checked AS (
    SELECT row_no, ebeln, matnr, lifnr, bedat,
        CASE
            WHEN ebeln IS NULL THEN 'no_order_number'
            WHEN lifnr NOTNULL AND lifnr NOT IN (SELECT lifnr FROM lfa1) THEN 'unknown_vendor'
            WHEN matnr NOTNULL AND matnr NOT IN (SELECT matnr FROM mara) THEN 'unknown_material'
            ELSE 'loaded'
        END AS outcome
    FROM clean_orders
)
SELECT row_no, ebeln, matnr, outcome, printf('%05d', 10 * row_number() OVER lines) AS ebelp, matkl,
    first_value(lifnr) OVER lines AS header_lifnr, first_value(bedat) OVER lines AS header_bedat
FROM checked LEFT JOIN mara USING (matnr) WHERE outcome = 'loaded'
WINDOW lines AS (PARTITION BY ebeln ORDER BY row_no)
UNION ALL BY NAME
SELECT row_no, ebeln, matnr, outcome FROM checked WHERE outcome <> 'loaded'
