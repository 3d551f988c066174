-- Event-log rows whose payload is a JSON object, the object as obj.
SELECT *, data AS obj FROM bot_events WHERE json_valid(data) AND json_type(data) = 'OBJECT'
