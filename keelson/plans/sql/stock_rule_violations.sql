-- Rows breaking each declared rule of the stock tables.
WITH company_keys AS (SELECT ticker, count(*) AS n FROM companies GROUP BY ticker),
price_keys AS (SELECT ticker, trade_date, count(*) AS n FROM daily_prices GROUP BY ticker, trade_date),
trade_keys AS (SELECT trade_id, count(*) AS n FROM stock_trades GROUP BY trade_id)
SELECT 'companies_pk' AS rule,
       coalesce((SELECT sum(n) FROM company_keys WHERE n > 1 OR ticker IS NULL), 0)::BIGINT AS violating_rows
UNION ALL SELECT 'prices_pk', coalesce((SELECT sum(n) FROM price_keys
                                        WHERE n > 1 OR ticker IS NULL OR trade_date IS NULL), 0)::BIGINT
UNION ALL SELECT 'prices_close_not_null', (SELECT count(*) FROM daily_prices WHERE close IS NULL)::BIGINT
UNION ALL SELECT 'prices_fk', (SELECT count(*) FROM daily_prices p WHERE ticker IS NOT NULL
                               AND NOT EXISTS (SELECT 1 FROM companies c WHERE c.ticker = p.ticker))::BIGINT
UNION ALL SELECT 'trades_pk', coalesce((SELECT sum(n) FROM trade_keys WHERE n > 1 OR trade_id IS NULL), 0)::BIGINT
UNION ALL SELECT 'trades_side', (SELECT count(*) FROM stock_trades WHERE side NOT IN ('BUY', 'SELL'))::BIGINT
UNION ALL SELECT 'trades_quantity', (SELECT count(*) FROM stock_trades WHERE quantity <= 0)::BIGINT
UNION ALL SELECT 'trades_fk', (SELECT count(*) FROM stock_trades t WHERE ticker IS NOT NULL
                               AND NOT EXISTS (SELECT 1 FROM companies c WHERE c.ticker = t.ticker))::BIGINT
