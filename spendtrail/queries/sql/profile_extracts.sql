-- uses: typed_orders, typed_receipts, typed_invoices
SELECT 'order_extract' AS extract_name, 'n_rows' AS metric, count(*)::DOUBLE AS value
FROM order_extract
UNION ALL SELECT 'requisition_extract', 'n_rows', count(*) FROM requisition_extract
UNION ALL SELECT 'receipt_extract', 'n_rows', count(*) FROM receipt_extract
UNION ALL SELECT 'invoice_extract', 'n_rows', count(*) FROM invoice_extract
UNION ALL SELECT 'order_extract', 'total_spend', coalesce(sum(netwr), 0) FROM typed_orders
UNION ALL SELECT 'receipt_extract', 'on_time_pct', 100 * avg(on_time::INT) FROM typed_receipts
UNION ALL SELECT 'invoice_extract', 'blocked_pct', 100 * avg(is_blocked::INT) FROM typed_invoices
UNION ALL SELECT 'invoice_extract', 'repeated_invoices', count(*) - count(DISTINCT [belnr, lifnr])
FROM typed_invoices
