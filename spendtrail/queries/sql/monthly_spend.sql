SELECT strftime(bedat, '%Y-%m') AS year_month, count(DISTINCT ebeln) AS po_count,
    sum(netwr) AS total_spend,
    (round(100 * sum(netwr) / count(netwr)) / 100)::DECIMAL(13, 2) AS avg_po_value,
    count(DISTINCT lifnr) AS unique_vendors
FROM ekpo JOIN ekko USING (ebeln)
WHERE ekko.loekz IS DISTINCT FROM 'X' AND bedat >= DATE '2024-12-31' GROUP BY ALL
