SELECT * FROM mseg
WHERE bwart = '101' AND ebeln IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ebeln ORDER BY budat NULLS LAST, mblnr, mjahr, zeile) = 1
