-- uses: invoice_lines, live_items
WITH dated AS (
    SELECT ebeln, lifnr, ekgrp, bedat, created_at::DATE AS entered_on,
        (SELECT min(budat) FROM mseg WHERE ebeln = ekko.ebeln AND bwart = '101') AS first_gr_date,
        (
            SELECT min(budat) FROM invoice_lines
            WHERE ebeln = ekko.ebeln AND rbstat IS DISTINCT FROM 'R'
        ) AS first_inv_date
    FROM ekko WHERE loekz IS DISTINCT FROM 'X'
)
SELECT *, greatest(entered_on - first_gr_date, entered_on - first_inv_date) AS days_late,
    (SELECT coalesce(sum(netwr), 0) FROM live_items WHERE ebeln = dated.ebeln) AS order_value
FROM dated WHERE first_gr_date < entered_on OR first_inv_date < entered_on
