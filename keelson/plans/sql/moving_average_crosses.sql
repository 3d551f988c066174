-- Days where the 50-row average of close crosses the 200-row average, once 200 rows exist.
WITH ma AS (
    SELECT ticker, trade_date, close,
           row_number() OVER w AS row_num,
           avg(close) OVER (w ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS ma50,
           avg(close) OVER (w ROWS BETWEEN 199 PRECEDING AND CURRENT ROW) AS ma200
    FROM daily_prices
    WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)
), settled AS (
    SELECT *, ma50 > ma200 AS above FROM ma WHERE row_num >= 200
), flagged AS (
    SELECT *, lag(above) OVER (PARTITION BY ticker ORDER BY trade_date) AS prev FROM settled
)
SELECT ticker, trade_date, round(close, 2) AS close, round(ma50, 2) AS ma50, round(ma200, 2) AS ma200,
       CASE WHEN above THEN 'GOLDEN CROSS (bullish)' ELSE 'DEATH CROSS (bearish)' END AS signal
FROM flagged
WHERE prev IS NOT NULL AND prev <> above
