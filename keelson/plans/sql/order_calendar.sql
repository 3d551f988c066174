-- One calendar row per distinct order date among kept retail orders.
SELECT DISTINCT CAST(strftime(CAST(d AS DATE), '%Y%m%d') AS INTEGER) AS date_key,
       CAST(d AS DATE) AS full_date,
       CAST(year(d) AS INTEGER) AS year,
       CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(month(d) AS INTEGER) AS month,
       monthname(d) AS month_name,
       dayname(d) AS day_of_week,
       CASE WHEN isodow(d) IN (6, 7) THEN 1 ELSE 0 END AS is_weekend
FROM ({kept}) k
