-- Per sector: tickers with prices, mean latest close and mean first-to-last return.
WITH t AS (
    SELECT ticker, arg_min(close, trade_date) AS first_close, arg_max(close, trade_date) AS last_close
    FROM daily_prices GROUP BY ticker
)
SELECT c.sector, count(*) AS companies, round(avg(t.last_close), 2) AS avg_latest_close,
       round(avg(100 * (t.last_close - t.first_close) / t.first_close), 1) AS avg_total_return_pct
FROM t JOIN companies c ON c.ticker = t.ticker
GROUP BY c.sector
