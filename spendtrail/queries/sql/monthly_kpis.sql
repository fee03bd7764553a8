-- uses: document_fact
SELECT strftime(po_date, '%Y-%m') AS year_month, count(DISTINCT po_number) AS po_count,
    sum(po_value) AS total_spend,
    (round(100 * sum(po_value) / count(po_value)) / 100)::DECIMAL(13, 2) AS avg_po_value,
    count(DISTINCT vendor_number) AS unique_vendors,
    round(10 * sum(pr_to_po_days) / count(pr_to_po_days)) / 10 AS avg_pr_to_po_days,
    round(1000 * sum(on_time_delivery::INT) / nullif(count(gr_posting_date), 0)) / 10
        AS on_time_delivery_pct,
    round(1000 * sum(price_matched::INT) / nullif(count(invoice_number), 0)) / 10
        AS invoice_match_pct,
    count(*) FILTER (lifecycle_status = 'P2P Complete') AS completed_cycles,
    count(*) FILTER (lifecycle_status = 'PO Open — Awaiting GR') AS open_pos,
    count(*) FILTER (lifecycle_status = 'Invoice Blocked') AS blocked_invoices
FROM document_fact GROUP BY ALL
