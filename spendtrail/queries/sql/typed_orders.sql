SELECT * REPLACE (
    try_cast(
        if(bedat SIMILAR TO '\d{4}-\d\d-\d\d' AND bedat >= '1900', bedat, NULL) AS DATE
    ) AS bedat,
    if(menge SIMILAR TO '-?\d{1,10}(\.\d{1,3})?', menge, NULL)::DECIMAL(13, 3) AS menge,
    if(netpr SIMILAR TO '-?\d{1,9}(\.\d{1,2})?', netpr, NULL)::DECIMAL(11, 2) AS netpr,
    if(netwr SIMILAR TO '-?\d{1,11}(\.\d{1,2})?', netwr, NULL)::DECIMAL(13, 2) AS netwr,
    try_cast(
        if(eindt SIMILAR TO '\d{4}-\d\d-\d\d' AND eindt >= '1900', eindt, NULL) AS DATE
    ) AS eindt
)
FROM (
    SELECT row_no, extracted_on, nullif(COLUMNS(* EXCLUDE (row_no, extracted_on)), '')
    FROM order_extract
)
