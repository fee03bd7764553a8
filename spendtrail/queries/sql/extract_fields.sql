-- uses: typed_orders, typed_requisitions, typed_receipts, typed_invoices
FROM (
    SELECT 'order_extract' AS extract_name, *
    FROM (SELECT row_no, COLUMNS(* EXCLUDE (row_no, extracted_on))::TEXT FROM order_extract)
    UNPIVOT INCLUDE NULLS (delivered FOR column_name IN (COLUMNS(* EXCLUDE row_no)))
    UNION ALL
    SELECT 'requisition_extract' AS extract_name, *
    FROM (SELECT row_no, COLUMNS(* EXCLUDE (row_no, extracted_on))::TEXT FROM requisition_extract)
    UNPIVOT INCLUDE NULLS (delivered FOR column_name IN (COLUMNS(* EXCLUDE row_no)))
    UNION ALL
    SELECT 'receipt_extract' AS extract_name, *
    FROM (SELECT row_no, COLUMNS(* EXCLUDE (row_no, extracted_on))::TEXT FROM receipt_extract)
    UNPIVOT INCLUDE NULLS (delivered FOR column_name IN (COLUMNS(* EXCLUDE row_no)))
    UNION ALL
    SELECT 'invoice_extract' AS extract_name, *
    FROM (SELECT row_no, COLUMNS(* EXCLUDE (row_no, extracted_on))::TEXT FROM invoice_extract)
    UNPIVOT INCLUDE NULLS (delivered FOR column_name IN (COLUMNS(* EXCLUDE row_no)))
) JOIN (
    SELECT 'order_extract' AS extract_name, *
    FROM (SELECT row_no, COLUMNS(* EXCLUDE (row_no, extracted_on))::TEXT FROM typed_orders)
    UNPIVOT INCLUDE NULLS (typed FOR column_name IN (COLUMNS(* EXCLUDE row_no)))
    UNION ALL
    SELECT 'requisition_extract' AS extract_name, *
    FROM (SELECT row_no, COLUMNS(* EXCLUDE (row_no, extracted_on))::TEXT FROM typed_requisitions)
    UNPIVOT INCLUDE NULLS (typed FOR column_name IN (COLUMNS(* EXCLUDE row_no)))
    UNION ALL
    SELECT 'receipt_extract' AS extract_name, *
    FROM (SELECT row_no, COLUMNS(* EXCLUDE (row_no, extracted_on))::TEXT FROM typed_receipts)
    UNPIVOT INCLUDE NULLS (typed FOR column_name IN (COLUMNS(* EXCLUDE row_no)))
    UNION ALL
    SELECT 'invoice_extract' AS extract_name, *
    FROM (SELECT row_no, COLUMNS(* EXCLUDE (row_no, extracted_on))::TEXT FROM typed_invoices)
    UNPIVOT INCLUDE NULLS (typed FOR column_name IN (COLUMNS(* EXCLUDE row_no)))
) USING (extract_name, row_no, column_name)
