-- Every invalid raw retail row, unchanged, with the first rule it breaks.
SELECT seq, source_file, order_id, order_date, store, sku, product_name, category, quantity, unit_price,
       reject_reason
FROM ({validity}) v
WHERE reject_reason IS NOT NULL
