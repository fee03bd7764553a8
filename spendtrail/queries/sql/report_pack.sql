-- uses: top_vendors, cycle_times, vendor_on_time, open_order_aging, blocked_invoices
-- uses: monthly_spend, clearing_backlog
SELECT 'top_vendors' AS report_name, count(*) AS n_rows,
    coalesce(sum(total_spend), 0) AS control_total
FROM top_vendors
UNION ALL SELECT 'cycle_times', count(*), coalesce(sum(total_days), 0)::BIGINT FROM cycle_times
UNION ALL SELECT 'vendor_on_time', count(*), coalesce(sum(on_time_count), 0)::BIGINT
FROM vendor_on_time
UNION ALL SELECT 'open_order_aging', count(*), coalesce(sum(po_value), 0) FROM open_order_aging
UNION ALL SELECT 'blocked_invoices', count(*), coalesce(sum(invoice_amount), 0)
FROM blocked_invoices
UNION ALL SELECT 'monthly_spend', count(*), coalesce(sum(total_spend), 0) FROM monthly_spend
UNION ALL SELECT 'clearing_backlog', count(*), coalesce(sum(gr_amount), 0) FROM clearing_backlog
