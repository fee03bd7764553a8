SELECT * REPLACE (
    if(menge SIMILAR TO '-?\d{1,10}(\.\d{1,3})?', menge, NULL)::DECIMAL(13, 3) AS menge,
    try_cast(
        if(badat SIMILAR TO '\d{4}-\d\d-\d\d' AND badat >= '1900', badat, NULL) AS DATE
    ) AS badat
)
FROM (
    SELECT row_no, extracted_on, nullif(COLUMNS(* EXCLUDE (row_no, extracted_on)), '')
    FROM requisition_extract
)
