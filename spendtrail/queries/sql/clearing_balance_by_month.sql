-- uses: invoice_lines
WITH postings(ebeln, budat, goods, bills) AS (
    SELECT ebeln, budat, dmbtr, 0 FROM mseg WHERE bwart = '101'
    UNION ALL SELECT ebeln, budat, -dmbtr, 0 FROM mseg WHERE bwart IN ('102', '122')
    UNION ALL SELECT ebeln, budat, 0, dmbtr FROM invoice_lines WHERE rbstat = 'A'
)
SELECT *, sum(received - invoiced) OVER (PARTITION BY lifnr ORDER BY year_month) AS balance
FROM (
    SELECT lifnr, strftime(budat, '%Y-%m') AS year_month,
        coalesce(sum(goods), 0) AS received, coalesce(sum(bills), 0) AS invoiced
    FROM postings JOIN ekko USING (ebeln) WHERE budat IS NOT NULL GROUP BY ALL
)
