-- Redemption attempts per (status, failure class) and the value pending on conditions never redeemed.
WITH r AS (
    SELECT json_extract_string(obj, '$.condition_id') AS condition_id, json_extract_string(obj, '$.status') AS status,
           lower(coalesce(json_extract_string(obj, '$.error'), '')) AS e,
           try_cast(trim(json_extract_string(obj, '$.payout')) AS DOUBLE) AS payout,
           try_cast(trim(json_extract_string(obj, '$.size')) AS DOUBLE) AS size
    FROM ({events}) x WHERE event_type = 'redeem'
), done AS (SELECT DISTINCT condition_id FROM r WHERE status = 'success')
SELECT status,
       CASE WHEN e LIKE '%gas%' OR e LIKE '%insufficient funds%' THEN 'no_gas' WHEN e LIKE '%nonce%' THEN 'nonce'
            WHEN e LIKE '%revert%' THEN 'revert' WHEN trim(e) <> '' THEN 'other' ELSE 'none' END AS failure_class,
       count(*) AS attempts,
       coalesce(sum(CASE WHEN d.condition_id IS NULL THEN CASE WHEN payout > 0 THEN payout ELSE size END END), 0.0)
           AS pending_value
FROM r LEFT JOIN done d ON r.condition_id = d.condition_id
GROUP BY 1, 2
