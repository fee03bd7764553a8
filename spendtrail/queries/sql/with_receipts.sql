-- uses: rollup_fact
SELECT ebeln, matnr, menge, eindt, gr_date, gr_qty, gr_amount, delivery_delay_days,
    on_time_delivery, gr_coverage_pct, gr_posted
FROM rollup_fact
