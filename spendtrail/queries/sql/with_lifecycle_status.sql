-- uses: rollup_fact
SELECT ebeln, matnr, gr_posted, inv_posted, has_blocked_inv, lifecycle_status FROM rollup_fact
