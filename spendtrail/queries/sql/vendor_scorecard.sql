-- uses: rollup_fact
SELECT lifnr, vendor_name, count(ebeln) AS total_pos, coalesce(sum(netwr), 0) AS total_spend,
    (round(100 * sum(netwr) / count(netwr)) / 100)::DECIMAL(13, 2) AS avg_po_value,
    round(1000 * sum(on_time_delivery::INT) / count(*)) / 10 AS on_time_delivery_rate,
    avg(delivery_delay_days) AS avg_delivery_delay,
    round(1000 * sum(price_match::INT) / count(*)) / 10 AS invoice_match_rate,
    100 * sum(has_blocked_inv::INT) / count(*) AS blocked_invoice_rate,
    avg(pr_to_po_days) AS avg_pr_to_po_days
FROM rollup_fact WHERE lifnr IS NOT NULL GROUP BY lifnr, vendor_name
