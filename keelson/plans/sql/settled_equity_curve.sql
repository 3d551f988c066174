-- Bankroll path per account over live SETTLE results with a profit, from a starting bankroll of 20.
WITH r AS (
    SELECT id, account, timestamp, try_cast(trim(CASE WHEN action IS NOT NULL THEN json_extract_string(extra, '$.pnl') END) AS DOUBLE)
           AS pnl
    FROM ({payload}) p WHERE dry_run = 0 AND action = 'SETTLE'
), c AS (
    SELECT id, account, sum(pnl) OVER w AS cum_pnl, 20 + sum(pnl) OVER w AS bankroll,
           greatest(20, max(20 + sum_pnl) OVER w) AS peak,
           avg(CASE WHEN pnl > 0 THEN 1.0 ELSE 0.0 END) OVER w AS win_rate,
           CAST(sum(CASE WHEN pnl > 0 THEN 1 ELSE 0 END) OVER (PARTITION BY account ORDER BY timestamp, id ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS INTEGER)
               AS recent_wins
    FROM (SELECT *, sum(pnl) OVER (PARTITION BY account ORDER BY timestamp, id ROWS UNBOUNDED PRECEDING) AS sum_pnl
          FROM r WHERE pnl IS NOT NULL AND isfinite(pnl)) x
    WINDOW w AS (PARTITION BY account ORDER BY timestamp, id ROWS UNBOUNDED PRECEDING)
)
SELECT id, account, cum_pnl, bankroll, peak, 100 * (peak - bankroll) / peak AS drawdown_pct, win_rate, recent_wins,
       bankroll < 0.50 AS halted
FROM c
