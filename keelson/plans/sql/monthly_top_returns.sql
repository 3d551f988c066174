-- Top three tickers per calendar month by first-open to last-close return, ties kept.
WITH m AS (
    SELECT ticker, strftime(trade_date, '%Y-%m') AS month,
           arg_min(open, trade_date) AS o, arg_max(close, trade_date) AS c
    FROM daily_prices GROUP BY ticker, month
), r AS (
    SELECT month, ticker, round(100 * (c - o) / o, 2) AS return_pct FROM m
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY month ORDER BY return_pct DESC) AS month_rank FROM r
)
SELECT month, CAST(month_rank AS INTEGER) AS month_rank, r.ticker, c.sector, return_pct
FROM ranked r JOIN companies c ON c.ticker = r.ticker
WHERE month_rank <= 3
