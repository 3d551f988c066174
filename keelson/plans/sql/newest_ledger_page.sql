-- The 50 newest ledger rows, newest first, numbered from 1.
SELECT CAST(row_number() OVER (ORDER BY timestamp DESC, id DESC) AS INTEGER) AS page_rank,
       id, timestamp, market, action, side, investment
FROM ({payload}) l
QUALIFY page_rank <= 50
