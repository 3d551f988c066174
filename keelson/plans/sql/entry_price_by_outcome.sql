-- Mean and median entry price of live SELL and SETTLE rows per side, for all, winning and losing rows.
WITH c AS (
    SELECT side, profit_pct,
           coalesce(try_cast(trim(json_extract_string(extra, '$.price')) AS DOUBLE),
                    CASE side WHEN 'UP' THEN up_price WHEN 'DOWN' THEN down_price END) AS price
    FROM ({payload}) p WHERE dry_run = 0 AND action IN ('SELL', 'SETTLE') AND side IS NOT NULL
), s AS (
    SELECT side, 'all' AS "group", price FROM c
    UNION ALL SELECT side, CASE WHEN profit_pct > 0 THEN 'win' ELSE 'loss' END, price FROM c
)
SELECT side, "group", count(*) AS trades, avg(price) AS mean_price, median(price) AS median_price
FROM s GROUP BY side, "group"
