-- One-month change and last-day volume against the window mean, as of the latest trade date.
WITH a AS (SELECT max(trade_date) AS as_of FROM daily_prices),
w AS (
    SELECT p.* FROM daily_prices p, a
    WHERE p.trade_date > a.as_of - INTERVAL 1 MONTH AND p.trade_date <= a.as_of
), g AS (
    SELECT ticker, arg_max(close, trade_date) AS price, arg_min(close, trade_date) AS first_close,
           arg_max(volume, trade_date) AS last_volume, avg(volume) AS avg_volume
    FROM w GROUP BY ticker
)
SELECT ticker, price, round(100 * (price - first_close) / first_close, 2) AS change_pct,
       CASE WHEN avg_volume = 0 THEN 0.0 ELSE round(last_volume / avg_volume, 2) END AS volume_ratio,
       (CASE WHEN avg_volume = 0 THEN 0.0 ELSE round(last_volume / avg_volume, 2) END) > 1.5 AS unusual
FROM g
