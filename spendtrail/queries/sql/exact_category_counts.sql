WITH items AS (
    SELECT matkl, date_trunc('month', bedat) AS month, ebeln, matnr, lifnr
    FROM ekpo JOIN ekko USING (ebeln) WHERE ekko.loekz IS DISTINCT FROM 'X' AND bedat NOTNULL
), spans AS (
    SELECT cells.*, ebeln, matnr, lifnr, datediff('month', items.month, cells.month) AS age
    FROM (SELECT DISTINCT matkl, month FROM items) cells
    JOIN items ON items.matkl IS NOT DISTINCT FROM cells.matkl WHERE age BETWEEN 0 AND 11
)
SELECT matkl, strftime(month, '%Y-%m'), count(*) FILTER (age = 0),
    count(DISTINCT ebeln) FILTER (age = 0), count(DISTINCT matnr) FILTER (age = 0),
    count(DISTINCT lifnr) FILTER (age = 0), count(DISTINCT matnr), count(DISTINCT lifnr)
FROM spans GROUP BY matkl, month
