-- uses: headline_kpis, top_groups, status_mix, vendor_delivery_bands
SELECT 'vendor_on_time' AS panel, vendor_name AS label, lifnr, on_time_delivery_rate AS value, band
FROM vendor_delivery_bands
UNION ALL SELECT 'top_group', matkl, NULL, spend_millions, NULL FROM top_groups
UNION ALL SELECT 'status_count', lifecycle_status, NULL, n_rows, NULL FROM status_mix
UNION ALL SELECT 'status_pct', lifecycle_status, NULL, pct, NULL FROM status_mix
UNION ALL SELECT 'kpi', kpi, NULL, figure, NULL
FROM (SELECT COLUMNS(*)::DOUBLE FROM headline_kpis)
UNPIVOT INCLUDE NULLS (figure FOR kpi IN (COLUMNS(*)))
