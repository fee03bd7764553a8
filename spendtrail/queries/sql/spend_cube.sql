-- uses: live_items
SELECT grouping(lifnr, matkl, year_month) AS level_id, lifnr, matkl, year_month,
    count(*) AS n_items, count(DISTINCT ebeln) AS n_orders, coalesce(sum(netwr), 0) AS total_spend
FROM (SELECT *, strftime(bedat, '%Y-%m') AS year_month FROM live_items)
GROUP BY CUBE (lifnr, matkl, year_month) HAVING count(*) > 0
