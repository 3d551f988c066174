-- Per account: profit of early exits against settlements, median exit price, and deep cuts at 0.04 or less.
WITH p AS (
    -- Only rows with an action have an object payload to read pnl and price from.
    SELECT account, action,
           try_cast(trim(CASE WHEN action IS NOT NULL THEN json_extract_string(extra, '$.pnl') END) AS DOUBLE) AS pnl,
           try_cast(trim(CASE WHEN action IS NOT NULL THEN json_extract_string(extra, '$.price') END) AS DOUBLE) AS price
    FROM ({payload}) x WHERE dry_run = 0
), a AS (
    SELECT account,
           coalesce(sum(CASE WHEN action = 'SELL' THEN coalesce(pnl, 0) END), 0) AS cut_pnl,
           coalesce(sum(CASE WHEN action = 'SETTLE' THEN coalesce(pnl, 0) END), 0) AS settle_pnl,
           median(CASE WHEN action = 'SELL' THEN price END) AS median_exit_price,
           count(*) FILTER (WHERE action = 'SELL') AS cuts,
           count(*) FILTER (WHERE action = 'SELL' AND price <= 0.04) AS deep_cuts
    FROM p GROUP BY account
)
SELECT account, CASE WHEN settle_pnl > 0 THEN abs(cut_pnl / settle_pnl) ELSE 0.0 END AS cut_ratio,
       median_exit_price, cuts, deep_cuts
FROM a
