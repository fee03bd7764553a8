SELECT * REPLACE (
    if(mjahr SIMILAR TO '\d{4}', mjahr, NULL)::SMALLINT AS mjahr,
    if(menge SIMILAR TO '-?\d{1,10}(\.\d{1,3})?', menge, NULL)::DECIMAL(13, 3) AS menge,
    try_cast(
        if(budat SIMILAR TO '\d{4}-\d\d-\d\d' AND budat >= '1900', budat, NULL) AS DATE
    ) AS budat,
    if(dmbtr SIMILAR TO '-?\d{1,11}(\.\d{1,2})?', dmbtr, NULL)::DECIMAL(13, 2) AS dmbtr,
    if(on_time IN ('True', 'False'), on_time = 'True', NULL) AS on_time
)
FROM (
    SELECT row_no, extracted_on, nullif(COLUMNS(* EXCLUDE (row_no, extracted_on)), '')
    FROM receipt_extract
)
