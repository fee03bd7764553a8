-- uses: invoice_lines
SELECT ebeln, lifnr, bedat,
    ebeln IN (SELECT ebeln FROM ekpo) AS has_items,
    (SELECT min(badat) FROM eban WHERE ebeln = ekko.ebeln) AS requested,
    (SELECT min(eindt) FROM ekpo WHERE ebeln = ekko.ebeln) AS due,
    (SELECT min(budat) FROM mseg WHERE ebeln = ekko.ebeln AND bwart = '101') AS received,
    (SELECT min(budat) FROM invoice_lines WHERE ebeln = ekko.ebeln) AS invoiced
FROM ekko WHERE loekz IS DISTINCT FROM 'X'
