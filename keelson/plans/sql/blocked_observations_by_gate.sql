-- Gate-skip events counted by the stable key their free-text reason maps to.
WITH v AS (
    SELECT CASE WHEN json_valid(data) THEN data END AS j FROM bot_events WHERE event_type = 'gate_skip'
), s AS (
    SELECT lower(json_extract_string(j, '$.reason')) AS r FROM v WHERE json_type(j) = 'OBJECT'
), k AS (
    SELECT CASE
        WHEN r LIKE '%conviction too low%' THEN 'gate_conviction_low'
        WHEN r LIKE '%no directional%' THEN 'gate_no_direction'
        WHEN r LIKE '%choppy regime%' THEN 'gate_chop_regime'
        WHEN r LIKE '%price div%' THEN 'gate_price_div'
        WHEN r LIKE '%edge%' AND r LIKE '%slope%' THEN 'gate_edge_slope'
        WHEN r LIKE '%edge%' THEN 'gate_edge_low'
        WHEN r LIKE '%signal strength%' THEN 'gate_signal_strength'
        WHEN r LIKE '%quality%' THEN 'gate_quote_quality'
        WHEN r LIKE '%hysteresis%' THEN 'gate_hysteresis'
        WHEN r LIKE '%early window%' THEN 'gate_time_early'
        WHEN r LIKE '%prime window%' THEN 'gate_time_prime'
        WHEN r LIKE '%mid-late window%' THEN 'gate_time_mid'
        WHEN r LIKE '%too late%' THEN 'gate_time_late'
        WHEN r LIKE '%drag%' THEN 'gate_drag_high'
        WHEN r LIKE '%approach skip%' THEN 'gate_approach_skip'
        ELSE 'gate_other_' || coalesce(nullif(regexp_replace(left(regexp_replace(
                 regexp_replace(r, '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g'), 30), '_+$', ''), ''), 'unknown')
    END AS gate_key
    FROM s
    WHERE r IS NOT NULL AND trim(r) <> ''
)
SELECT gate_key, count(*) AS blocked FROM k GROUP BY gate_key
