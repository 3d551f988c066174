-- Valid rows flagged as duplicates unless they are the earliest valid row of their order id.
SELECT seq, CAST(t_order AS BIGINT) AS order_id,
       row_number() OVER (PARTITION BY CAST(t_order AS BIGINT) ORDER BY seq) > 1 AS is_duplicate
FROM ({validity}) v
WHERE reject_reason IS NULL
