-- uses: document_fact
SELECT vendor_number, vendor_name, count(DISTINCT po_number) AS total_pos,
    sum(po_value) AS total_spend,
    (round(100 * sum(po_value) / count(po_value)) / 100)::DECIMAL(13, 2) AS avg_po_value,
    round(1000 * sum(on_time_delivery::INT) / count(*)) / 10 AS on_time_delivery_pct,
    round(10 * sum(delivery_delay_days) / count(delivery_delay_days)) / 10 AS avg_delay_days,
    round(1000 * sum(price_matched::INT) / nullif(count(invoice_number), 0)) / 10
        AS invoice_match_pct,
    round(1000 * sum(invoice_blocked::INT) / nullif(count(invoice_number), 0)) / 10
        AS blocked_invoice_pct,
    round(10 * sum(pr_to_po_days) / count(pr_to_po_days)) / 10 AS avg_pr_to_po_days,
    round(10 * sum(gr_to_invoice_days) / count(gr_to_invoice_days)) / 10 AS avg_gr_to_inv_days
FROM document_fact GROUP BY ALL
