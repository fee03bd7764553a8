-- uses: invoice_lines
SELECT month_end, bukrs, count(*) AS n_receipts, count(DISTINCT ebeln) AS n_orders,
    coalesce(sum(dmbtr), 0) AS backlog_amount, max(month_end - budat) AS oldest_days
FROM mseg JOIN ekko USING (ebeln)
LEFT JOIN (
    SELECT ebeln, min(budat) AS cleared FROM invoice_lines WHERE rbstat = 'A' GROUP BY ebeln
) USING (ebeln)
JOIN (
    SELECT last_day(DATE '2024-01-01' + to_months(range::INT)) AS month_end FROM range(24)
) ON month_end - budat > 30
WHERE bwart = '101' AND (cleared IS NULL OR cleared > month_end) GROUP BY month_end, bukrs
