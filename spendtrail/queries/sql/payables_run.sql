WITH invoices AS (
    SELECT belnr, gjahr, bukrs, lifnr, bldat, dmbtr, rbstat,
        if(regexp_full_match(zterm, 'D[0-9]{3}'), bldat + try_cast(zterm[2:] AS INT), NULL)
            AS due_on
    FROM rbkp WHERE rbstat IN ('A', 'B') AND dmbtr > 0
), totals AS (
    SELECT DISTINCT belnr, gjahr, paid_on,
        sum(amount) OVER (PARTITION BY belnr, gjahr ORDER BY paid_on) AS so_far
    FROM payments WHERE paid_on IS NOT NULL AND amount IS NOT NULL
), lows AS (
    SELECT *, min(so_far) OVER (PARTITION BY belnr, gjahr ORDER BY paid_on DESC) AS lowest_from_here
    FROM totals
), summed AS (
    SELECT invoices.*, coalesce(arg_max(so_far, paid_on), 0) AS paid,
        min(paid_on) FILTER (lowest_from_here >= dmbtr) AS settled_on
    FROM invoices LEFT JOIN lows USING (belnr, gjahr) GROUP BY ALL
)
SELECT * EXCLUDE (settled_on),
    CASE WHEN paid <= 0 THEN 'unpaid' WHEN paid < dmbtr THEN 'part_paid'
        WHEN paid = dmbtr THEN 'settled' ELSE 'overpaid' END AS status,
    settled_on, settled_on - bldat AS days_to_pay, settled_on - due_on AS days_late
FROM summed
