-- uses: document_fact
SELECT *,
    round(1000000 * total_spend / nullif(100 * sum(total_spend) OVER (), 0)) / 100 AS spend_pct
FROM (
    SELECT material_group, material_type, count(DISTINCT po_number) AS po_count,
        count(DISTINCT material_number) AS unique_materials,
        count(DISTINCT vendor_number) AS unique_vendors, sum(po_value) AS total_spend,
        (round(100 * sum(po_value) / count(po_value)) / 100)::DECIMAL(13, 2) AS avg_po_value
    FROM document_fact GROUP BY ALL
)
