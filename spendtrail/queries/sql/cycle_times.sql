-- uses: order_milestones
SELECT DISTINCT ebeln AS po_number, orders.lifnr AS vendor, badat AS pr_date, bedat AS po_date,
    received AS first_gr_date, invoiced AS first_inv_date,
    bedat - badat AS pr_to_po_days, received - bedat AS po_to_gr_days,
    invoiced - received AS gr_to_inv_days, invoiced - badat AS total_days
FROM order_milestones orders LEFT JOIN eban USING (ebeln)
WHERE has_items AND received IS NOT NULL
