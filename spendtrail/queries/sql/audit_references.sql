SELECT *, count(*) AS n_rows
FROM (
    SELECT 'ekko', 'lfa1', lifnr, NULL FROM ekko ANTI JOIN lfa1 USING (lifnr)
    UNION ALL SELECT 'ekpo', 'ekko', ebeln, NULL FROM ekpo ANTI JOIN ekko USING (ebeln)
    UNION ALL SELECT 'ekpo', 'mara', matnr, NULL FROM ekpo ANTI JOIN mara USING (matnr)
    UNION ALL SELECT 'mseg', 'ekpo', ebeln, ebelp::TEXT
    FROM mseg ANTI JOIN ekpo USING (ebeln, ebelp) WHERE ebelp IS NOT NULL
    UNION ALL SELECT 'rbkp', 'lfa1', lifnr, NULL FROM rbkp ANTI JOIN lfa1 USING (lifnr)
    UNION ALL SELECT 'rseg', 'rbkp', belnr, gjahr::TEXT
    FROM rseg ANTI JOIN rbkp USING (belnr, gjahr) WHERE gjahr IS NOT NULL
    UNION ALL SELECT 'rseg', 'ekpo', ebeln, ebelp::TEXT
    FROM rseg ANTI JOIN ekpo USING (ebeln, ebelp) WHERE ebelp IS NOT NULL
) orphans(child_table, parent_table, key_1, key_2)
WHERE key_1 IS NOT NULL GROUP BY ALL
