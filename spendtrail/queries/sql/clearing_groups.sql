-- uses: invoice_lines
WITH RECURSIVE billed AS (
    FROM invoice_lines WHERE ebeln IS NOT NULL AND rbstat IS DISTINCT FROM 'R'
), links AS (
    SELECT DISTINCT a.ebeln AS one, b.ebeln AS other
    FROM billed a JOIN billed b USING (belnr, gjahr)
), reach(ebeln, linked) AS (
    SELECT one, other FROM links
    UNION SELECT ebeln, other FROM reach JOIN links ON one = linked
), members AS (
    SELECT ebeln, min(linked) AS group_id FROM reach GROUP BY ebeln
), goods AS (
    SELECT group_id, sum(dmbtr) AS amount
    FROM members JOIN mseg USING (ebeln) WHERE bwart = '101' GROUP BY group_id
)
SELECT group_id, count(DISTINCT ebeln) AS n_orders, count(DISTINCT (belnr, gjahr)) AS n_invoices,
    coalesce(sum(dmbtr), 0) AS invoiced, coalesce(min(amount), 0) AS received,
    received - invoiced AS balance
FROM members JOIN billed USING (ebeln) LEFT JOIN goods USING (group_id) GROUP BY group_id
