-- uses: row_outcomes
SELECT extract_name,
    count(outcome) AS rows_before,
    count(*) FILTER (outcome = 'deleted') AS rows_deleted,
    count(*) FILTER (outcome = 'repeated') AS rows_repeated,
    count(*) FILTER (outcome = 'not_positive') AS rows_not_positive,
    count(*) FILTER (outcome = 'kept') AS rows_after
FROM (
    VALUES ('order_extract'), ('requisition_extract'), ('receipt_extract'), ('invoice_extract')
) extracts(extract_name)
LEFT JOIN row_outcomes USING (extract_name)
GROUP BY extract_name
