-- uses: headline_kpis
SELECT 'on_time_delivery_rate' AS kpi, on_time_delivery_rate AS value, 90::DOUBLE AS target,
    CASE WHEN value >= 90 THEN 'good' WHEN value >= 75 THEN 'warning' ELSE 'bad' END AS grade
FROM headline_kpis
UNION ALL
SELECT 'invoice_match_rate', invoice_match_rate AS value, 95,
    CASE WHEN value >= 95 THEN 'good' WHEN value >= 85 THEN 'warning' ELSE 'bad' END
FROM headline_kpis
UNION ALL
SELECT 'blocked_invoice_rate', blocked_invoice_rate AS value, 5,
    CASE WHEN value <= 5 THEN 'good' WHEN value <= 10 THEN 'warning' ELSE 'bad' END
FROM headline_kpis
