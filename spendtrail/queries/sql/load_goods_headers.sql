WITH loaded AS (
    SELECT * FROM mkpf
    WHERE length(mblnr) <= 10 AND mjahr IS NOT NULL AND coalesce(length(usnam), 0) <= 12
    QUALIFY row_no = min(row_no) OVER (PARTITION BY mblnr, mjahr)
), named AS (
    SELECT mblnr, mjahr FROM mkpf UNION SELECT mblnr, mjahr FROM mseg
), rejected AS (
    SELECT mblnr, mjahr, count(*) AS n FROM mkpf ANTI JOIN loaded USING (row_no) GROUP BY ALL
), lines AS (
    SELECT mblnr, mjahr, count(*) AS n, bool_or(mseg.budat <> loaded.budat) AS differs
    FROM mseg LEFT JOIN loaded USING (mblnr, mjahr) GROUP BY ALL
)
SELECT mblnr, mjahr, bldat, budat, usnam, budat - bldat AS posting_lag_days,
    coalesce(rejected.n, 0) AS n_rejected, coalesce(lines.n, 0) AS n_lines,
    CASE WHEN row_no IS NULL THEN 'no_header' WHEN lines.n IS NULL THEN 'no_lines'
        WHEN budat IS NULL THEN 'undated' WHEN differs THEN 'date_differs' ELSE 'ok' END AS verdict
FROM named
LEFT JOIN loaded USING (mblnr, mjahr)
LEFT JOIN rejected USING (mblnr, mjahr)
LEFT JOIN lines USING (mblnr, mjahr)
WHERE mblnr IS NOT NULL AND mjahr IS NOT NULL
