-- Ledger rows with payload fields (NULL when the payload is not a JSON object).
WITH v AS (SELECT *, CASE WHEN json_valid(extra) THEN extra END AS j FROM trade_ledger),
o AS (SELECT * EXCLUDE (j), CASE WHEN json_type(j) = 'OBJECT' THEN j END AS obj FROM v)
SELECT * EXCLUDE (obj),
    json_extract_string(obj, '$.action') AS action,
    json_extract_string(obj, '$.side') AS side,
    json_extract_string(obj, '$.approach') AS approach,
    try_cast(json_extract_string(obj, '$.conviction') AS DOUBLE) AS conviction
FROM o
