-- uses: live_items
WITH points AS (
    SELECT werks, matkl, x,
        coalesce(sum(netwr) FILTER (datediff('month', DATE '2024-01-01', bedat) = x), 0) AS y
    FROM live_items, range(24) months(x)
    WHERE bedat BETWEEN DATE '2024-01-01' AND DATE '2025-12-31' GROUP BY werks, matkl, x
), trends AS (
    SELECT werks, matkl, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
    FROM points GROUP BY ALL
)
SELECT werks, matkl, year_month, greatest(intercept + slope * x, 0) AS forecast_spend,
    slope AS monthly_slope
FROM trends, (VALUES (24, '2026-01'), (25, '2026-02'), (26, '2026-03')) ahead(x, year_month)
