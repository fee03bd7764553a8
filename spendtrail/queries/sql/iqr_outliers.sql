-- uses: clean_orders
SELECT ebeln, matnr, lifnr, vendor_name, matkl, netwr,
    (q1 - 1.5 * (q3 - q1)) / 100 AS lower_fence, (q3 + 1.5 * (q3 - q1)) / 100 AS upper_fence
FROM (
    SELECT *, (100 * netwr)::DOUBLE AS cents,
        quantile_cont(cents, 0.25) OVER () AS q1, quantile_cont(cents, 0.75) OVER () AS q3
    FROM clean_orders
)
WHERE cents NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
