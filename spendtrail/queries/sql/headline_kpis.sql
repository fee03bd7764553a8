-- uses: rollup_fact
SELECT count(*) AS total_pos, coalesce(sum(netwr), 0) AS total_spend, avg(netwr) AS avg_po_value,
    avg(pr_to_po_days) AS avg_pr_to_po_days, median(pr_to_po_days::DOUBLE) AS median_pr_to_po,
    avg(gr_to_inv_days) AS avg_gr_to_inv_days,
    100 * sum(on_time_delivery::INT) / count(*) AS on_time_delivery_rate,
    avg(delivery_delay_days) AS avg_delivery_delay,
    100 * sum(price_match::INT) / count(*) AS invoice_match_rate,
    100 * sum(has_blocked_inv::INT) / count(*) AS blocked_invoice_rate,
    100 * sum(gr_posted::INT) / count(*) AS gr_posted_rate
FROM rollup_fact
