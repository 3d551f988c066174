-- The ten best and ten worst live closed trades by return, ties to the lower id.
WITH c AS (
    SELECT *, CASE WHEN up_price IS NOT NULL AND down_price IS NOT NULL THEN up_price + down_price - 1 END AS drag
    FROM ({payload}) l
    WHERE dry_run = 0 AND action IN ('SELL', 'SETTLE') AND profit_pct IS NOT NULL
), r AS (
    SELECT *, row_number() OVER (ORDER BY profit_pct DESC, id) AS best_rank,
              row_number() OVER (ORDER BY profit_pct ASC, id) AS worst_rank
    FROM c
)
SELECT 'best' AS list, CAST(best_rank AS INTEGER) AS rank, id, market, side, profit_pct, conviction, approach, drag
FROM r WHERE best_rank <= 10
UNION ALL
SELECT 'worst', CAST(worst_rank AS INTEGER), id, market, side, profit_pct, conviction, approach, drag
FROM r WHERE worst_rank <= 10
