SELECT date_trunc('minute', ts) - to_minutes(back) AS window_start, kind, count(*) AS events, count(*) / 10 AS per_minute
FROM (SELECT event_id, any_value(ts) AS ts, any_value(kind) AS kind FROM interactions GROUP BY event_id), range(10) AS r(back)
GROUP BY ALL
