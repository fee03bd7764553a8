-- uses: payables_run
WITH parts AS (
    SELECT belnr, gjahr, ebeln, (100 * sum(if(dmbtr > 0, dmbtr, 0)))::HUGEINT AS cents,
        sum(cents) OVER (PARTITION BY belnr, gjahr) AS all_cents
    FROM rseg GROUP BY belnr, gjahr, ebeln
), shares AS (
    SELECT ebeln, belnr, settled_on,
        sign(paid) * ((2 * (100 * abs(paid))::HUGEINT * cents + all_cents)
            // nullif(2 * all_cents, 0))::DECIMAL(30, 0) * 0.01 AS share
    FROM parts JOIN payables_run USING (belnr, gjahr)
), orders AS (
    SELECT ebeln, lifnr, bedat, (SELECT min(badat) FROM eban WHERE ebeln = ekko.ebeln) AS pr_date,
        count(belnr) AS n_invoices, coalesce(sum(share), 0) AS paid_amount,
        CASE WHEN count(belnr) = 0 THEN 'not_invoiced'
            WHEN count(settled_on) = count(belnr) THEN 'paid' ELSE 'awaiting_payment' END AS stage,
        if(stage = 'paid', max(settled_on), NULL) AS paid_on
    FROM ekko LEFT JOIN shares USING (ebeln)
    WHERE loekz IS DISTINCT FROM 'X' GROUP BY ekko.ebeln, lifnr, bedat
)
SELECT *, paid_on - bedat AS po_to_payment_days, paid_on - pr_date AS total_days FROM orders
