-- Revenue and units of kept retail orders by year, month and the sku's first-seen category.
WITH k AS (SELECT * FROM ({kept}) k),
cat AS (
    SELECT t_sku, regexp_replace(category, '^\s+|\s+$', '', 'g') AS category
    FROM (SELECT *, row_number() OVER (PARTITION BY t_sku ORDER BY seq) AS rn FROM k) f
    WHERE rn = 1
)
SELECT CAST(year(k.d) AS INTEGER) AS year, CAST(month(k.d) AS INTEGER) AS month, monthname(k.d) AS month_name,
       cat.category,
       CAST(sum(CAST(k.t_qty AS BIGINT) * k.p) AS DECIMAL(18, 2)) AS revenue,
       sum(CAST(k.t_qty AS BIGINT)) AS units
FROM k JOIN cat USING (t_sku)
GROUP BY 1, 2, 3, 4
