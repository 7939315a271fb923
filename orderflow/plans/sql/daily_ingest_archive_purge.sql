WITH runs AS (SELECT DISTINCT msg_time::DATE AS run_date FROM order_messages),
fates AS (
    SELECT msg_time::DATE AS ingested_on, total_amount, (
        SELECT min(run_date)
        FROM runs
        WHERE run_date >= msg_time::DATE AND order_time::DATE < run_date - 1
    ) AS archived_on
    FROM streamed
)
SELECT
    run_date,
    count(*) FILTER (archived_on = run_date) AS archived_count,
    coalesce(sum(total_amount) FILTER (archived_on = run_date), 0) AS archived_value,
    count(*) FILTER (archived_on IS NULL OR archived_on > run_date) AS live_count,
    count(*) AS total_orders,
    coalesce(sum(total_amount), 0) AS total_revenue
FROM runs
JOIN fates ON ingested_on <= run_date
GROUP BY run_date
