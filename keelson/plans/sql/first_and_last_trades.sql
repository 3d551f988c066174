-- Win rate and mean return of the first and last 50 live closing trades of accounts with at least 100.
WITH c AS (
    SELECT account, profit_pct,
           row_number() OVER (PARTITION BY account ORDER BY timestamp, id) AS k,
           count(*) OVER (PARTITION BY account) AS n
    FROM ({payload}) p WHERE dry_run = 0 AND action IN ('SELL', 'SETTLE')
), s AS (
    SELECT account, 'first' AS segment, profit_pct FROM c WHERE n >= 100 AND k <= 50
    UNION ALL SELECT account, 'last', profit_pct FROM c WHERE n >= 100 AND k > n - 50
)
SELECT account, segment, count(*) AS trades,
       avg(CASE WHEN profit_pct > 0 THEN 1.0 WHEN profit_pct IS NOT NULL THEN 0.0 END) AS win_rate,
       avg(profit_pct) AS avg_return
FROM s GROUP BY account, segment
