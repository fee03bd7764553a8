-- uses: clean_orders
SELECT ebeln, matnr, menge, netpr, netwr, netwr_recalc, variance_from_original FROM clean_orders
