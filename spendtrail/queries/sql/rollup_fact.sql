-- uses: clean_orders, clean_requisitions, clean_receipts, clean_invoices
SELECT ebeln, lifnr, vendor_name, matnr, txz01, matkl, bedat, eindt, menge, netpr, netwr, ekgrp,
    pr_date, bedat - pr_date AS pr_to_po_days,
    gr_date, gr_qty, gr_amount,
    gr_date - eindt AS delivery_delay_days,
    coalesce(gr_date <= eindt, false) AS on_time_delivery,
    if(gr_qty > menge, 100, 100 * gr_qty / menge) AS gr_coverage_pct,
    gr_date IS NOT NULL AS gr_posted,
    inv_date, inv_amount, inv_count, blocked_count,
    inv_date - gr_date AS gr_to_inv_days,
    coalesce(
        inv_amount IS NOT NULL AND (netwr < 0 OR 20 * abs(inv_amount - netwr) < netwr), false
    ) AS price_match,
    inv_date IS NOT NULL AS inv_posted,
    coalesce(blocked_count > 0, false) AS has_blocked_inv,
    CASE
        WHEN NOT gr_posted THEN 'PO Open — Awaiting GR'
        WHEN NOT inv_posted THEN 'GR Done — Awaiting Invoice'
        WHEN has_blocked_inv THEN 'Invoice Blocked'
        ELSE 'P2P Complete'
    END AS lifecycle_status
FROM clean_orders
LEFT JOIN (SELECT ebeln, min(badat) AS pr_date FROM clean_requisitions GROUP BY ebeln) USING (ebeln)
LEFT JOIN (
    SELECT ebeln, min(budat) AS gr_date, sum(menge) AS gr_qty, coalesce(sum(dmbtr), 0) AS gr_amount
    FROM clean_receipts GROUP BY ebeln
) USING (ebeln)
LEFT JOIN (
    SELECT ebeln, min(bldat) AS inv_date, coalesce(sum(dmbtr), 0) AS inv_amount,
        count(belnr) AS inv_count, count(*) FILTER (is_blocked) AS blocked_count
    FROM clean_invoices GROUP BY ebeln
) USING (ebeln)
