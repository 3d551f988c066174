-- Live SELL and SETTLE rows in left-closed conviction bins with edges 0, 0.05, 0.10, 0.20, 0.50 and 1.
WITH c AS (
    SELECT profit_pct, investment,
           coalesce(conviction, try_cast(trim(json_extract_string(extra, '$.confidence')) AS DOUBLE), 0.0) AS conv
    FROM ({payload}) p WHERE dry_run = 0 AND action IN ('SELL', 'SETTLE')
), b AS (
    SELECT *, CASE WHEN conv >= 0 AND conv < 0.05 THEN 0.0 WHEN conv >= 0.05 AND conv < 0.10 THEN 0.05
                   WHEN conv >= 0.10 AND conv < 0.20 THEN 0.10 WHEN conv >= 0.20 AND conv < 0.50 THEN 0.20
                   WHEN conv >= 0.50 AND conv < 1 THEN 0.50 END AS bin_lo
    FROM c
)
SELECT bin_lo, count(*) AS trades, count(*) FILTER (WHERE profit_pct > 0) AS wins,
       avg(CASE WHEN profit_pct > 0 THEN 1.0 WHEN profit_pct IS NOT NULL THEN 0.0 END) AS win_rate,
       avg(profit_pct) AS avg_return, sum(profit_pct * investment) AS total_pnl
FROM b WHERE bin_lo IS NOT NULL GROUP BY bin_lo
