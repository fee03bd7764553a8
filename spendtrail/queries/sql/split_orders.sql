-- uses: clean_orders
WITH small AS (
    SELECT ebeln, lifnr, bedat, sum(coalesce(netwr, 0)) AS value
    FROM clean_orders WHERE ebeln IS NOT NULL GROUP BY ALL HAVING value < 50000
)
SELECT days.lifnr, days.bedat, count(*) AS n_orders, sum(value) AS total
FROM (SELECT DISTINCT lifnr, bedat FROM small) days
JOIN small ON small.lifnr = days.lifnr AND days.bedat - small.bedat BETWEEN 0 AND 7
GROUP BY ALL HAVING n_orders >= 3 AND total >= 50000
