-- uses: rollup_fact
SELECT lifnr, stage, target_days, count(days) AS n_measured,
    count(*) FILTER (days > target_days) AS n_over,
    100 * (n_measured - n_over) / nullif(n_measured, 0) AS within_pct
FROM (
    SELECT lifnr, 'pr_to_po' AS stage, 3 AS target_days, pr_to_po_days AS days FROM rollup_fact
    UNION ALL SELECT lifnr, 'gr_to_invoice', 7, gr_to_inv_days FROM rollup_fact
)
WHERE lifnr IS NOT NULL GROUP BY lifnr, stage, target_days
