-- Valid retail rows that are the earliest valid row of their order id: the orders a load keeps.
SELECT * EXCLUDE (rn)
FROM (
    SELECT *, row_number() OVER (PARTITION BY CAST(t_order AS BIGINT) ORDER BY seq) AS rn
    FROM ({validity}) v
    WHERE reject_reason IS NULL
) f
WHERE rn = 1
