SELECT * REPLACE (
    if(gjahr SIMILAR TO '\d{4}', gjahr, NULL)::SMALLINT AS gjahr,
    try_cast(
        if(bldat SIMILAR TO '\d{4}-\d\d-\d\d' AND bldat >= '1900', bldat, NULL) AS DATE
    ) AS bldat,
    try_cast(
        if(budat SIMILAR TO '\d{4}-\d\d-\d\d' AND budat >= '1900', budat, NULL) AS DATE
    ) AS budat,
    if(menge SIMILAR TO '-?\d{1,10}(\.\d{1,3})?', menge, NULL)::DECIMAL(13, 3) AS menge,
    if(dmbtr SIMILAR TO '-?\d{1,11}(\.\d{1,2})?', dmbtr, NULL)::DECIMAL(13, 2) AS dmbtr,
    if(price_variance_pct SIMILAR TO '-?\d{1,5}(\.\d{1,2})?', price_variance_pct, NULL)
        ::DECIMAL(7, 2) AS price_variance_pct,
    if(is_blocked IN ('True', 'False'), is_blocked = 'True', NULL) AS is_blocked
)
FROM (
    SELECT row_no, extracted_on, nullif(COLUMNS(* EXCLUDE (row_no, extracted_on)), '')
    FROM invoice_extract
)
