-- uses: rollup_fact, headline_kpis, vendor_scorecard
WITH largest AS (FROM vendor_scorecard ORDER BY total_spend DESC, lifnr, vendor_name LIMIT 1)
SELECT total_pos, total_spend, gr_posted_rate,
    (SELECT 100 * sum(inv_posted::INT) / count(*) FROM rollup_fact) AS inv_posted_rate,
    on_time_delivery_rate, avg_pr_to_po_days,
    (SELECT vendor_name FROM largest) AS top_vendor_name,
    (SELECT total_spend FROM largest) AS top_vendor_spend
FROM headline_kpis
