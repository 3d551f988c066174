-- (order, work order, updated time) keys that occur more than once in the raw status events.
SELECT order_id, work_order_id, updated_ts, count(*) AS row_count
FROM work_order_events
GROUP BY order_id, work_order_id, updated_ts
HAVING count(*) > 1
