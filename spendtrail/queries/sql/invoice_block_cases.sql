-- uses: invoice_lines
-- Each order that the model is given, with its outcome if the model may learn from it.
SELECT ebeln, lifnr, bedat >= '2025-07-01' AS is_new, outcome,
    if(is_new, NULL, early_outcome) AS known_outcome
FROM ekko
LEFT JOIN (
    SELECT ebeln, bool_or(rbstat = 'B') AS outcome,
        bool_or(rbstat = 'B') FILTER (budat < '2025-07-01') AS early_outcome
    FROM invoice_lines WHERE rbstat IN ('A', 'B') AND budat NOTNULL GROUP BY ebeln
) USING (ebeln)
WHERE loekz IS DISTINCT FROM 'X' AND bedat NOTNULL
