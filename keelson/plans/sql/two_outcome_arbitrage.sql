-- Buy-both pricing of every two-outcome market in each event's latest document.
WITH latest AS (
    SELECT * FROM event_docs QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_ts DESC, fetch_id DESC) = 1
), m AS (
    SELECT l.id AS event_id, u.m AS m, (SELECT max(fetched_ts) FROM event_docs) AS as_of
    FROM latest l, unnest(l.markets) AS u(m)
), p AS (
    SELECT event_id, m.id AS market_id, as_of, try_strptime(m.endDate, '%Y-%m-%dT%H:%M:%SZ') AS end_ts,
           CASE WHEN json_valid(m.outcomePrices) THEN m.outcomePrices END AS j
    FROM m
), pj AS (
    SELECT * EXCLUDE (j), CASE WHEN json_type(j) = 'ARRAY' THEN json_extract_string(j, '$[*]') END AS prices FROM p
), q AS (
    SELECT *, try_cast(trim(prices[1]) AS DOUBLE) AS p1, try_cast(trim(prices[2]) AS DOUBLE) AS p2 FROM pj
    WHERE len(prices) = 2
)
SELECT event_id, market_id, p1 + p2 AS cost, 100 * (1 - (p1 + p2)) AS gap, 100 * (1 - (p1 + p2)) - 2 AS net,
       (100 * (1 - (p1 + p2)) - 2) / (p1 + p2) AS roi, 100 * (1 - (p1 + p2)) - 2 > 0 AS tradeable,
       CASE WHEN end_ts IS NULL THEN -1
            ELSE greatest(0, floor((epoch_us(end_ts) - epoch_us(as_of)) / 1000000)) END::BIGINT AS secs_to_expiry
FROM q
WHERE p1 IS NOT NULL AND p2 IS NOT NULL AND isfinite(p1) AND isfinite(p2)
