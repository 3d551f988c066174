-- Live SELL and SETTLE profit summed per (account, market, side), then bets, wins and losses per account.
WITH p AS (
    -- A non-NULL action means the payload is an object, so its pnl can be read from it directly.
    SELECT account, market, side, try_cast(trim(CASE WHEN action IS NOT NULL THEN json_extract_string(extra, '$.pnl') END) AS DOUBLE)
           AS pnl
    FROM ({payload}) x
    WHERE dry_run = 0 AND action IN ('SELL', 'SETTLE')
), g AS (
    SELECT account, sum(CASE WHEN pnl IS NULL OR NOT isfinite(pnl) THEN 0.0 ELSE pnl END) AS g
    FROM p GROUP BY account, market, side
)
SELECT account, count(*) AS bets, count(*) FILTER (WHERE g > 0.001) AS wins,
       count(*) FILTER (WHERE g < -0.001) AS losses, sum(g) AS total_pnl
FROM g GROUP BY account
