-- Win and loss profile of live SELL and SETTLE rows overall, per side and per approach.
WITH c AS (
    SELECT side, coalesce(approach, 'unknown') AS approach, profit_pct, investment,
           profit_pct * investment AS dollar_pnl
    FROM ({payload}) p WHERE dry_run = 0 AND action IN ('SELL', 'SETTLE')
), s AS (
    SELECT 'all' AS dimension, 'all' AS value, * FROM c
    UNION ALL SELECT 'side', side, * FROM c
    UNION ALL SELECT 'approach', approach, * FROM c
), a AS (
    SELECT dimension, value, count(*) AS trades, count(*) FILTER (WHERE profit_pct > 0) AS wins,
           count(*) FILTER (WHERE profit_pct IS NULL OR profit_pct <= 0) AS losses,
           avg(profit_pct) AS avg_return, max(profit_pct) AS best_return, min(profit_pct) AS worst_return,
           sum(investment) AS total_investment, sum(dollar_pnl) AS total_pnl
    FROM s GROUP BY dimension, value
)
SELECT *, total_pnl / CASE WHEN total_investment IS NULL OR total_investment < 0.01 THEN 0.01
                           ELSE total_investment END AS roi
FROM a
