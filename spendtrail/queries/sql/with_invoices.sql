-- uses: rollup_fact
SELECT ebeln, matnr, netwr, inv_date, inv_amount, inv_count, blocked_count, gr_to_inv_days,
    price_match, inv_posted, has_blocked_inv
FROM rollup_fact
