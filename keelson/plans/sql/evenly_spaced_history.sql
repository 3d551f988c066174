-- At most 60 evenly spaced feature rows per market, at indexes floor(k * n / 60).
WITH r AS (
    SELECT obs_id, slug, ts, q_mid, p_raw,
           row_number() OVER (PARTITION BY slug ORDER BY ts, obs_id) - 1 AS i,
           count(*) OVER (PARTITION BY slug) AS n
    FROM feature_log
)
SELECT obs_id, slug, ts, q_mid, p_raw
FROM r
WHERE n <= 60 OR i IN (SELECT floor(k * n / 60) FROM range(60) t(k))
