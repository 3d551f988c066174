-- One row per order: valid attempts, bucket, work orders and missed reasons as sorted text lists.
WITH g AS (
    SELECT order_id,
        count(DISTINCT CASE WHEN is_cancelled = 'N' AND delivery_status_code NOT IN (1, 6, 20)
                            THEN work_order_id END) AS total_attempts,
        list_sort(list_distinct(list(CAST(work_order_id AS VARCHAR)))) AS wos,
        list_sort(list_distinct(list(CASE WHEN delivery_status_code IN (10, 11, 19) THEN
            coalesce(nullif(regexp_replace(coalesce(missed_reason_code, ''), '^\s+|\s+$', '', 'g'), ''),
                     'noneProvided') END) FILTER (WHERE delivery_status_code IN (10, 11, 19)))) AS reasons,
        max(fiscal_year_week) AS fiscal_year_week,
        max(invoiced_amount) AS invoiced_amount
    FROM work_order_events
    GROUP BY order_id
)
SELECT order_id, CAST(fiscal_year_week AS INTEGER) AS fiscal_year_week, total_attempts,
    CASE total_attempts WHEN 0 THEN 'No Valid Attempt' WHEN 1 THEN 'Single Attempt' WHEN 2 THEN 'Two Attempts'
         ELSE '3+ Attempts' END AS attempt_bucket,
    array_to_string(wos, ', ') AS work_order_list,
    CASE WHEN reasons IS NULL OR len(reasons) = 0 THEN 'No Missed Reason' ELSE array_to_string(reasons, ', ') END
        AS missed_reason_codes,
    invoiced_amount
FROM g
