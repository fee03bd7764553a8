-- uses: invoice_lines
WITH receipts AS (
    SELECT *,
        sum(menge) OVER (PARTITION BY ebeln, ebelp ORDER BY budat, mblnr, mjahr, zeile) AS needed
    FROM mseg
    WHERE bwart = '101' AND menge > 0 AND ebeln NOTNULL AND ebelp NOTNULL AND budat NOTNULL
), bills AS (
    SELECT ebeln, ebelp, budat AS billed_on,
        sum(menge) OVER (PARTITION BY ebeln, ebelp ORDER BY budat) AS billed
    FROM invoice_lines WHERE rbstat = 'A' AND menge > 0 AND budat IS NOT NULL
)
SELECT mblnr, mjahr, zeile, ebeln, ebelp, budat, menge,
    greatest(0, least(menge, coalesce(max(billed), 0) - (needed - menge))) AS cleared_qty,
    menge - cleared_qty AS open_qty,
    min(billed_on) FILTER (billed >= needed) AS cleared_on
FROM receipts LEFT JOIN bills USING (ebeln, ebelp)
GROUP BY mblnr, mjahr, zeile, ebeln, ebelp, budat, menge, needed
