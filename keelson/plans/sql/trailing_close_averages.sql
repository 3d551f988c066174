-- Trailing 50- and 200-row mean close per ticker, rows numbered by trade date.
SELECT ticker, trade_date, row_number() OVER w AS row_num, close,
       avg(close) OVER (w ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS ma50,
       avg(close) OVER (w ROWS BETWEEN 199 PRECEDING AND CURRENT ROW) AS ma200
FROM daily_prices
WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)
