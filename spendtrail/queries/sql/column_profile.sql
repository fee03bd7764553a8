-- uses: extract_fields
SELECT extract_name, column_name, count(row_no) AS n_rows,
    count(row_no) FILTER (coalesce(delivered, '') = '') AS n_empty,
    count(row_no) FILTER (delivered <> '' AND typed IS NULL) AS n_unreadable,
    count(DISTINCT typed) AS n_distinct
FROM (
    SELECT 'order_extract' AS extract_name, column_name FROM (DESCRIBE order_extract)
    UNION ALL SELECT 'requisition_extract', column_name FROM (DESCRIBE requisition_extract)
    UNION ALL SELECT 'receipt_extract', column_name FROM (DESCRIBE receipt_extract)
    UNION ALL SELECT 'invoice_extract', column_name FROM (DESCRIBE invoice_extract)
)
LEFT JOIN extract_fields USING (extract_name, column_name)
WHERE column_name NOT IN ('row_no', 'extracted_on') GROUP BY ALL
