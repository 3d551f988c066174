-- Sites with a missing or out-of-range latitude or longitude.
SELECT site_id, site_type, market_id, latitude, longitude
FROM delivery_sites
WHERE latitude IS NULL OR longitude IS NULL
   OR latitude NOT BETWEEN -90 AND 90 OR longitude NOT BETWEEN -180 AND 180
