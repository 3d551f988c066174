-- Per latency metric over its newest 2,000 samples: count, mean and the values at ranks n*p/100.
WITH s AS (
    SELECT id, timestamp, json_extract_string(obj, '$.metric') AS metric,
           try_cast(trim(json_extract_string(obj, '$.ms')) AS DOUBLE) AS ms
    FROM ({events}) e WHERE event_type = 'latency'
), r AS (
    SELECT *, row_number() OVER (PARTITION BY metric ORDER BY timestamp DESC, id DESC) AS rn
    FROM s WHERE ms IS NOT NULL AND isfinite(ms)
), k AS (
    SELECT metric, ms, row_number() OVER (PARTITION BY metric ORDER BY ms, id) - 1 AS k,
           count(*) OVER (PARTITION BY metric) AS n
    FROM r WHERE rn <= 2000
)
SELECT metric, count(*) AS n, avg(ms) AS mean_ms,
       max(CASE WHEN k = least(floor(n * 50 / 100), n - 1) THEN ms END) AS p50,
       max(CASE WHEN k = least(floor(n * 95 / 100), n - 1) THEN ms END) AS p95,
       max(CASE WHEN k = least(floor(n * 99 / 100), n - 1) THEN ms END) AS p99
FROM k GROUP BY metric
