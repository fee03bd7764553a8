-- uses: live_items
SELECT *,
    round(1000000 * total_spend / nullif(100 * sum(total_spend) OVER (), 0)) / 100 AS spend_pct
FROM (
    SELECT lifnr AS vendor_number, name1 AS vendor_name, count(DISTINCT ebeln) AS total_pos,
        sum(netwr) AS total_spend,
        (round(100 * sum(netwr) / count(netwr)) / 100)::DECIMAL(13, 2) AS avg_po_value
    FROM live_items JOIN lfa1 USING (lifnr) GROUP BY ALL
)
ORDER BY total_spend DESC NULLS LAST, vendor_number LIMIT 10
