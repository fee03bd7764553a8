-- uses: order_milestones
WITH steps(ebeln, place, step, day) AS (
    SELECT ebeln, 1, 'PR', requested FROM order_milestones
    UNION ALL SELECT ebeln, 2, 'PO', bedat FROM order_milestones
    UNION ALL SELECT ebeln, 3, 'GR', received FROM order_milestones
    UNION ALL SELECT ebeln, 4, 'IV', invoiced FROM order_milestones
), paths AS (
    SELECT string_agg(step, '>' ORDER BY day, place) AS variant, max(day) - min(day) AS days
    FROM steps WHERE day IS NOT NULL GROUP BY ebeln HAVING bool_or(step = 'PO')
)
SELECT variant, count(*) AS n_orders, 100 * count(*) / sum(count(*)) OVER () AS order_pct,
    avg(days) AS avg_days, median(days::DOUBLE) AS median_days
FROM paths GROUP BY variant
