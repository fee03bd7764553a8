-- uses: order_milestones
SELECT lifnr AS vendor_number, name1 AS vendor_name, count(*) AS total_pos,
    count(*) FILTER (received <= due) AS on_time_count,
    round(1000 * on_time_count / total_pos) / 10 AS on_time_pct,
    round(10 * sum(received - due) / count(received - due)) / 10 AS avg_delay_days
FROM order_milestones JOIN lfa1 USING (lifnr) WHERE has_items GROUP BY lifnr, name1
