-- Feature-log quotes of the 24 hours up to the latest observation.
SELECT obs_id, ts, slug, up_ask, down_ask, up_ask + down_ask AS total_ask
FROM feature_log
WHERE ts > (SELECT max(ts) FROM feature_log) - INTERVAL 24 HOURS
  AND ts <= (SELECT max(ts) FROM feature_log)
