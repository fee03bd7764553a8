-- uses: document_fact, vendor_kpis, monthly_kpis, category_spend
SELECT 'document_fact' AS view_name, count(*) AS n_rows, coalesce(sum(po_value), 0) AS total_spend,
    count(DISTINCT po_number) AS n_orders
FROM document_fact
UNION ALL
SELECT 'vendor_kpis', count(*), coalesce(sum(total_spend), 0), coalesce(sum(total_pos), 0)::BIGINT
FROM vendor_kpis
UNION ALL
SELECT 'monthly_kpis', count(*), coalesce(sum(total_spend), 0), coalesce(sum(po_count), 0)::BIGINT
FROM monthly_kpis
UNION ALL
SELECT 'category_spend', count(*), coalesce(sum(total_spend), 0), coalesce(sum(po_count), 0)::BIGINT
FROM category_spend
