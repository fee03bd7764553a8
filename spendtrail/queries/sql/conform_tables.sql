WITH tested(table_name, too_long, n_nulls) AS (
    SELECT 'lfa1',
        length(lifnr) > 10 OR length(name1) > 40 OR length(land1) > 3 OR length(ort01) > 25 OR
        length(stras) > 30 OR length(telf1) > 16 OR length(ktokk) > 4 OR length(sperr) > 1 OR
        length(loevm) > 1,
        (sperr IS NULL)::INT + (loevm IS NULL)::INT + (created_at IS NULL)::INT
    FROM lfa1
    UNION ALL
    SELECT 'mara',
        length(matnr) > 18 OR length(mtart) > 4 OR length(matkl) > 9 OR length(meins) > 3 OR
        length(mbrsh) > 1 OR length(bismt) > 18 OR length(maktx) > 40,
        0
    FROM mara
    UNION ALL
    SELECT 'eban',
        length(banfn) > 10 OR length(bnfpo) > 5 OR length(matnr) > 18 OR length(txz01) > 40 OR
        length(meins) > 3 OR length(afnam) > 12 OR length(werks) > 4 OR length(ekgrp) > 3 OR
        length(lifnr) > 10 OR length(ebeln) > 10 OR length(ebelp) > 5 OR length(loekz) > 1,
        (loekz IS NULL)::INT
    FROM eban
    UNION ALL
    SELECT 'ekko',
        length(ebeln) > 10 OR length(bukrs) > 4 OR length(bstyp) > 1 OR length(bsart) > 4 OR
        length(lifnr) > 10 OR length(ekorg) > 4 OR length(ekgrp) > 3 OR length(zterm) > 4 OR
        length(inco1) > 3 OR length(inco2) > 28 OR length(waers) > 5 OR length(loekz) > 1 OR
        length(statu) > 1,
        (bstyp IS NULL)::INT + (loekz IS NULL)::INT + (created_at IS NULL)::INT
    FROM ekko
    UNION ALL
    SELECT 'ekpo',
        length(ebeln) > 10 OR length(ebelp) > 5 OR length(matnr) > 18 OR length(txz01) > 40 OR
        length(werks) > 4 OR length(lgort) > 4 OR length(matkl) > 9 OR length(meins) > 3 OR
        length(waers) > 5 OR length(infnr) > 10 OR length(loekz) > 1 OR length(elikz) > 1 OR
        length(repos) > 1 OR length(webre) > 1,
        (loekz IS NULL)::INT + (elikz IS NULL)::INT + (repos IS NULL)::INT + (webre IS NULL)::INT
    FROM ekpo
    UNION ALL
    SELECT 'mseg',
        length(mblnr) > 10 OR length(zeile) > 4 OR length(bwart) > 3 OR length(matnr) > 18 OR
        length(werks) > 4 OR length(lgort) > 4 OR length(ebeln) > 10 OR length(ebelp) > 5 OR
        length(lifnr) > 10 OR length(meins) > 3 OR length(waers) > 5 OR length(charg) > 10,
        0
    FROM mseg
    UNION ALL
    SELECT 'rbkp',
        length(belnr) > 10 OR length(bukrs) > 4 OR length(lifnr) > 10 OR length(waers) > 5 OR
        length(zterm) > 4 OR length(rbstat) > 1 OR length(stblg) > 10,
        0
    FROM rbkp
    UNION ALL
    SELECT 'rseg',
        length(belnr) > 10 OR length(buzei) > 4 OR length(ebeln) > 10 OR length(ebelp) > 5 OR
        length(matnr) > 18 OR length(meins) > 3 OR length(mwskz) > 2,
        0
    FROM rseg
)
SELECT table_name, count(n_nulls) AS n_rows, count(*) FILTER (too_long) AS n_rejected,
    n_rows - n_rejected AS n_loaded,
    coalesce(sum(n_nulls) FILTER (too_long IS NOT TRUE), 0)::BIGINT AS n_defaulted
FROM unnest(['lfa1', 'mara', 'eban', 'ekko', 'ekpo', 'mseg', 'rbkp', 'rseg']) staging(table_name)
LEFT JOIN tested USING (table_name) GROUP BY table_name
