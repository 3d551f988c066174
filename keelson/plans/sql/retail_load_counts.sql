-- Read, loaded, duplicate and rejected counts of the retail feed with the 10% reject gate.
WITH v AS ({validity}), c AS (
    SELECT count(*) AS rows_read,
           count(*) FILTER (WHERE reject_reason IS NOT NULL) AS rows_rejected,
           count(DISTINCT CASE WHEN reject_reason IS NULL THEN CAST(t_order AS BIGINT) END) AS rows_loaded,
           count(*) FILTER (WHERE reject_reason IS NULL) AS valid_rows
    FROM v
)
SELECT rows_read, rows_loaded, valid_rows - rows_loaded AS rows_duplicate, rows_rejected,
       CASE WHEN rows_read > 0 THEN rows_rejected / rows_read ELSE 0.0 END AS reject_rate,
       (CASE WHEN rows_read > 0 THEN rows_rejected / rows_read ELSE 0.0 END) < 0.10 AS passed
FROM c
