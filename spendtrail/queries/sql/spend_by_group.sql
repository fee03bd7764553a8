-- uses: clean_orders
SELECT matkl, coalesce(sum(netwr), 0) AS total_spend, count(ebeln) AS po_count
FROM clean_orders GROUP BY matkl
