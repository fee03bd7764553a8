-- uses: rollup_fact
WITH profiles(profile, max_days, price, quantity, share, max_z, approval) AS (
    VALUES ('strict', 45, 0.02, 0.05, 20, 2, 25000), ('default', 30, 0.05, 0.10, 40, 3, 50000),
        ('lenient', 14, 0.08, 0.20, 60, 4, 100000)
), measured AS (
    SELECT *, abs(netwr - avg(netwr) OVER ()) / nullif(stddev_pop(netwr) OVER (), 0) AS z,
        inv_date - lag(inv_date) OVER (PARTITION BY lifnr, inv_amount ORDER BY inv_date) AS days
    FROM rollup_fact
), vendors AS (
    SELECT lifnr, 100 * sum(netwr) / nullif(sum(sum(netwr)) OVER (), 0) AS pct
    FROM rollup_fact GROUP BY lifnr, vendor_name
), small AS (
    FROM (
        SELECT ebeln, lifnr, bedat, sum(coalesce(netwr, 0)) AS value
        FROM rollup_fact WHERE ebeln IS NOT NULL GROUP BY ALL
    ) JOIN profiles ON value < approval
), findings(profile, check_name, lifnr, is_high) AS (
    SELECT profile, 'duplicate_invoices', lifnr, true
    FROM measured JOIN profiles ON days <= max_days AND lifnr IS NOT NULL
    UNION ALL
    SELECT profile, 'price_deviations', lifnr, abs(inv_amount - netwr) >= 0.10005 * abs(netwr)
    FROM measured JOIN profiles ON abs(inv_amount - netwr) > price * abs(netwr)
    UNION ALL
    SELECT profile, 'quantity_mismatches', lifnr, 20000 * abs(gr_qty - menge) >= 5001 * menge
    FROM measured JOIN profiles ON abs(gr_qty - menge) > quantity * menge
    UNION ALL
    SELECT profile, 'maverick_orders', lifnr, false FROM measured JOIN profiles ON pr_date IS NULL
    UNION ALL
    SELECT profile, 'vendor_concentration', lifnr, true
    FROM vendors JOIN profiles ON pct > share AND lifnr IS NOT NULL
    UNION ALL
    SELECT profile, 'invoice_before_receipt', lifnr, true
    FROM measured JOIN profiles ON inv_date < gr_date
    UNION ALL
    SELECT profile, 'zscore_outliers', lifnr, false FROM measured JOIN profiles ON z > max_z
    UNION ALL
    SELECT profile, 'split_orders', lifnr, false
    FROM (SELECT DISTINCT profile, lifnr, bedat AS day FROM small) JOIN small USING (profile, lifnr)
    WHERE day - bedat BETWEEN 0 AND 7
    GROUP BY profile, lifnr, day, approval HAVING count(*) >= 3 AND sum(value) >= approval
), expected AS (
    SELECT profile, unnest([
        'duplicate_invoices', 'price_deviations', 'quantity_mismatches', 'maverick_orders',
        'vendor_concentration', 'invoice_before_receipt', 'zscore_outliers', 'split_orders'
    ]) AS check_name
    FROM profiles
)
SELECT profile, check_name, count(is_high) AS n_findings, count(*) FILTER (is_high) AS n_high,
    count(DISTINCT lifnr) AS n_vendors
FROM expected LEFT JOIN findings USING (profile, check_name) GROUP BY ALL
