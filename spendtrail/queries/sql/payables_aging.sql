-- uses: payables_run
WITH taken AS (
    SELECT payables_run.*, budat FROM payables_run JOIN rbkp USING (belnr, gjahr)
), month_ends AS (
    SELECT last_day(DATE '2024-01-01' + INTERVAL (n) MONTH) AS month_end FROM range(24) months(n)
), rests AS (
    SELECT month_end, bukrs, coalesce(month_end - due_on, 0) AS late,
        dmbtr - (
            SELECT coalesce(sum(amount), 0) FROM payments
            WHERE belnr = taken.belnr AND gjahr = taken.gjahr AND paid_on <= month_end
        ) AS rest
    FROM taken JOIN month_ends ON budat <= month_end
), invoiced AS (
    SELECT bukrs AS company, last_day(budat) AS posted, sum(dmbtr) AS total FROM taken GROUP BY ALL
)
SELECT month_end, bukrs, count(*) AS n_open, sum(rest) AS open_amount,
    sum(if(late < 1, rest, 0)) AS not_due, sum(if(late BETWEEN 1 AND 30, rest, 0)) AS overdue_1_30,
    sum(if(late BETWEEN 31 AND 60, rest, 0)) AS overdue_31_60,
    sum(if(late > 60, rest, 0)) AS overdue_over_60,
    sum(rest) * day(month_end) / any_value(total) AS days_payable
FROM rests LEFT JOIN invoiced ON posted = month_end AND company IS NOT DISTINCT FROM bukrs
WHERE rest > 0 GROUP BY month_end, bukrs
