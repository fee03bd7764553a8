-- uses: clean_orders, live_items
SELECT ebeln, coalesce(e.n, 0) AS extract_lines, coalesce(s.n, 0) AS staging_lines,
    e.total AS extract_value, s.total AS staging_value,
    CASE
        WHEN s.n IS NULL THEN 'extract_only'
        WHEN e.n IS NULL THEN 'staging_only'
        WHEN e.n <> s.n THEN 'lines_differ'
        WHEN e.total <> s.total THEN 'value_differs'
        ELSE 'equal'
    END AS verdict
FROM (
    SELECT ebeln, count(*) AS n, sum(coalesce(netwr, 0)) AS total
    FROM clean_orders WHERE ebeln IS NOT NULL GROUP BY ebeln
) e
FULL JOIN (
    SELECT ebeln, count(*) AS n, sum(coalesce(netwr, 0)) AS total FROM live_items GROUP BY ebeln
) s USING (ebeln)
