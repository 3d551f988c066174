-- Products keyed by trimmed sku, attributes and key order from the kept order with the lowest seq.
WITH k AS (
    SELECT seq, t_sku AS sku,
           regexp_replace(product_name, '^\s+|\s+$', '', 'g') AS product_name,
           regexp_replace(category, '^\s+|\s+$', '', 'g') AS category
    FROM ({kept}) k
), f AS (
    SELECT *, row_number() OVER (PARTITION BY sku ORDER BY seq) AS rn FROM k
)
SELECT row_number() OVER (ORDER BY seq) AS product_key, sku, product_name, category
FROM f
WHERE rn = 1
