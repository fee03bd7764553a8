SELECT ekpo.*, lifnr, bedat FROM ekpo JOIN ekko USING (ebeln)
WHERE ekpo.loekz IS DISTINCT FROM 'X' AND ekko.loekz IS DISTINCT FROM 'X'
