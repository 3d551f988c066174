-- Latest non-deleted alert per (stop, route), where an event is an alert and a value below 25 deletes.
SELECT user_id AS stop_id, event_type AS route_id, event_id AS alert_id, CAST(ts AS TIMESTAMP) AS alert_time,
       value AS alert_value
FROM events
WHERE value >= 25
QUALIFY row_number() OVER (PARTITION BY user_id, event_type ORDER BY ts DESC, event_id DESC) = 1
