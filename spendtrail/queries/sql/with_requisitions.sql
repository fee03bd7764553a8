-- uses: rollup_fact
SELECT ebeln, matnr, bedat, pr_date, pr_to_po_days FROM rollup_fact
