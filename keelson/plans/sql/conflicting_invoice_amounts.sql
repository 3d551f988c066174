-- Orders whose events carry more than one distinct non-null invoiced amount.
SELECT order_id, count(DISTINCT invoiced_amount) AS distinct_amounts,
       min(invoiced_amount) AS min_amount, max(invoiced_amount) AS max_amount
FROM work_order_events
WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING count(DISTINCT invoiced_amount) > 1
