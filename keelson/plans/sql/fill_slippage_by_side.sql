-- Slippage in percent of BUY and SELL fills per side: count, mean and the signed value of largest size.
WITH f AS (
    SELECT id, timestamp, json_extract_string(obj, '$.side') AS side,
           try_cast(trim(json_extract_string(obj, '$.expected')) AS DOUBLE) AS expected,
           try_cast(trim(json_extract_string(obj, '$.actual')) AS DOUBLE) AS actual
    FROM ({events}) e
    WHERE event_type = 'fill' AND json_extract_string(obj, '$.action') IN ('BUY', 'SELL')
), s AS (
    SELECT *, 100 * (actual - expected) / expected AS slip FROM f
    WHERE expected > 0 AND isfinite(expected) AND actual IS NOT NULL AND isfinite(actual)
)
SELECT side, count(*) AS fills, avg(slip) AS mean_slippage, arg_max(slip, (abs(slip), -timestamp, -id)) AS worst_slippage
FROM s GROUP BY side
