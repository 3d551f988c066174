-- Raw retail rows with the first rule each one breaks (NULL when valid).
WITH t AS (
    SELECT *,
        regexp_replace(coalesce(sku, ''), '^\s+|\s+$', '', 'g') AS t_sku,
        regexp_replace(coalesce(order_id, ''), '^\s+|\s+$', '', 'g') AS t_order,
        regexp_replace(coalesce(order_date, ''), '^\s+|\s+$', '', 'g') AS t_date,
        regexp_replace(coalesce(store, ''), '^\s+|\s+$', '', 'g') AS t_store,
        regexp_replace(coalesce(quantity, ''), '^\s+|\s+$', '', 'g') AS t_qty,
        regexp_replace(regexp_replace(regexp_replace(coalesce(unit_price, ''), '^\s+|\s+$', '', 'g'), '^\$', ''),
                       '^\s+|\s+$', '', 'g') AS t_price
    FROM retail_feed
), typed AS (
    SELECT *,
        coalesce(try_strptime(t_date, '%Y-%m-%d'), try_strptime(t_date, '%m/%d/%Y'),
                 try_strptime(t_date, '%d-%b-%Y')) AS d,
        round(try_cast(t_price AS DECIMAL(38, 10)), 2) AS p
    FROM t
)
SELECT *,
    CASE
        WHEN t_sku = '' THEN 'missing sku'
        WHEN NOT regexp_full_match(t_order, '[+-]?[0-9]+') THEN 'invalid order_id'
        WHEN d IS NULL THEN 'unparseable date'
        WHEN t_store = '' THEN 'missing store'
        WHEN NOT regexp_full_match(t_qty, '[+-]?[0-9]+') OR try_cast(t_qty AS BIGINT) <= 0
             OR try_cast(t_qty AS BIGINT) > 2147483647 THEN 'non-positive quantity'
        WHEN p IS NULL OR p <= 0 THEN 'non-positive price'
    END AS reject_reason
FROM typed
