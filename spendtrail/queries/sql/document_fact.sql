-- uses: first_receipt, first_invoice
SELECT header.ebeln AS po_number, header.bukrs AS company_code, header.lifnr AS vendor_number,
    name1 AS vendor_name, bedat AS po_date, ekorg AS purch_org, header.ekgrp AS purch_group,
    item.ebelp AS po_item, item.matnr AS material_number, item.txz01 AS material_description,
    mtart AS material_type, item.matkl AS material_group, item.werks AS plant,
    item.menge AS po_quantity, item.meins AS uom, netpr AS unit_price, netwr AS po_value,
    eindt AS planned_delivery_date,
    banfn AS pr_number, badat AS pr_date, po_date - pr_date AS pr_to_po_days,
    receipt.mblnr AS gr_document, receipt.budat AS gr_posting_date,
    receipt.menge AS gr_quantity, receipt.dmbtr AS gr_amount,
    gr_posting_date - planned_delivery_date AS delivery_delay_days,
    (delivery_delay_days <= 0) IS TRUE AS on_time_delivery,
    invoice.belnr AS invoice_number, invoice.bldat AS invoice_date,
    invoice.dmbtr AS invoice_amount, invoice.rbstat AS invoice_status,
    invoice.budat - gr_posting_date AS gr_to_invoice_days,
    (invoice_status = 'B') IS TRUE AS invoice_blocked,
    (po_value <> 0 AND 20 * sign(po_value) * abs(invoice_amount - po_value) <= abs(po_value))
        IS TRUE AS price_matched,
    CASE
        WHEN gr_document IS NULL THEN 'PO Open — Awaiting GR'
        WHEN invoice_number IS NULL THEN 'GR Done — Awaiting Invoice'
        WHEN invoice_blocked THEN 'Invoice Blocked'
        ELSE 'P2P Complete'
    END AS lifecycle_status
FROM ekpo item
JOIN ekko header USING (ebeln)
LEFT JOIN eban USING (ebeln)
LEFT JOIN first_receipt receipt USING (ebeln)
LEFT JOIN first_invoice invoice USING (ebeln)
LEFT JOIN lfa1 ON lfa1.lifnr = header.lifnr
LEFT JOIN mara ON mara.matnr = item.matnr
WHERE header.loekz IS DISTINCT FROM 'X'
