-- Ledger totals per payload action (NULL action its own row) and over the whole ledger as 'ALL'.
WITH p AS ({payload}),
per AS (
    SELECT action, count(*) AS rows, coalesce(sum(investment), 0.0) AS total_invested,
           coalesce(sum(expected_profit), 0.0) AS total_expected_profit,
           count(*) FILTER (WHERE dry_run = 0) AS live_rows
    FROM p GROUP BY action
)
SELECT * FROM per
UNION ALL
SELECT 'ALL', count(*), coalesce(sum(investment), 0.0), coalesce(sum(expected_profit), 0.0),
       count(*) FILTER (WHERE dry_run = 0)
FROM p
