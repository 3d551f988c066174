-- Per ledger row: profit after a 2% payout fee when shares and investment are known, else the recorded
-- expected profit, and its share of the investment.
WITH p AS (
    SELECT id, market, investment,
           CASE WHEN shares > 0 AND investment > 0 THEN (1 - 0.02) * shares - investment ELSE expected_profit END AS pnl
    FROM trade_ledger
)
SELECT id, market, pnl, CASE WHEN investment IS NULL OR investment = 0 THEN NULL ELSE 100.0 * pnl / investment END
       AS pnl_pct
FROM p
