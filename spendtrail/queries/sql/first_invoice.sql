SELECT rseg.ebeln, rbkp.* FROM rbkp JOIN rseg USING (belnr, gjahr)
WHERE ebeln IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ebeln ORDER BY budat NULLS LAST, belnr, gjahr) = 1
