SELECT werks, ekgrp, count(*) AS n_open,
    count(*) FILTER (badat < DATE '2025-12-28') AS n_over_target,
    count(*) FILTER (lfdat < DATE '2025-12-31') AS n_past_date_wanted,
    avg(DATE '2025-12-31' - badat) AS avg_days_waiting,
    DATE '2025-12-31' - min(badat) AS oldest_days
FROM eban WHERE ebeln IS NULL AND loekz IS DISTINCT FROM 'X' GROUP BY werks, ekgrp
