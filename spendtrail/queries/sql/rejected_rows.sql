-- uses: row_outcomes, extract_fields
SELECT extract_name, row_no, if(outcome = 'kept', 'unreadable_field', outcome) AS reason,
    first_row_no, unreadable_columns
FROM row_outcomes
LEFT JOIN (
    SELECT extract_name, row_no,
        string_agg(column_name, ',' ORDER BY column_name) AS unreadable_columns
    FROM extract_fields WHERE delivered <> '' AND typed IS NULL GROUP BY ALL
) USING (extract_name, row_no)
WHERE outcome <> 'kept' OR unreadable_columns IS NOT NULL
