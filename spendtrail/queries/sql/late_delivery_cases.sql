-- Each item that the model is given, with its outcome if the model may learn from it.
SELECT ebeln, lifnr, bedat >= '2025-07-01' AS is_new, arrived > eindt AS outcome,
    if(NOT is_new AND arrived < '2025-07-01', outcome, NULL) AS known_outcome
FROM ekpo JOIN ekko USING (ebeln)
LEFT JOIN (
    SELECT ebeln, ebelp, min(budat) AS arrived FROM mseg WHERE bwart = '101' GROUP BY ALL
) USING (ebeln, ebelp)
WHERE ekpo.loekz IS DISTINCT FROM 'X' AND ekko.loekz IS DISTINCT FROM 'X'
    AND bedat NOTNULL AND eindt NOTNULL
