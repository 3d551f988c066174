-- Log lines per source merged with the previous line when level and msg match and it is under 5 s later.
WITH l AS (
    SELECT id, timestamp, source, json_extract_string(obj, '$.level') AS level,
           json_extract_string(obj, '$.msg') AS msg
    FROM ({events}) e WHERE event_type = 'log'
), s AS (
    SELECT *, CASE WHEN lag(level) OVER w IS NOT DISTINCT FROM level AND lag(msg) OVER w IS NOT DISTINCT FROM msg
                        AND timestamp - lag(timestamp) OVER w < 5 THEN 0 ELSE 1 END AS start
    FROM l WINDOW w AS (PARTITION BY source ORDER BY timestamp, id)
), r AS (
    SELECT *, sum(start) OVER (PARTITION BY source ORDER BY timestamp, id ROWS UNBOUNDED PRECEDING) AS entry FROM s
)
SELECT source, arg_min(id, (timestamp, id)) AS first_id, arg_min(level, (timestamp, id)) AS level,
       arg_min(msg, (timestamp, id)) AS msg, count(*) AS repeats, max(timestamp) AS last_ts
FROM r GROUP BY source, entry
