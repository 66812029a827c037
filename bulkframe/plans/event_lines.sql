-- Events as COPY CSV lines for a clock at UTC+05:30, and the instants they name.
WITH e AS (
  SELECT *, strftime(ts, '%Y-%m-%d') AS d, strftime(ts, '%H:%M:%S')
    || CASE WHEN epoch_us(ts) % 1000000 = 0 THEN '' ELSE rtrim('.' || lpad((epoch_us(ts) % 1000000)::VARCHAR, 6, '0'), '0') END AS t
  FROM events)
SELECT event_id, concat_ws(',', coalesce(event_id::VARCHAR, '\N'), coalesce(d || 'T' || t, '\N'), coalesce(t, '\N'),
    coalesce(d || 'T' || t || '+05:30', '\N'), coalesce(t || '+05:30', '\N'), coalesce(user_id::VARCHAR, '\N'),
    {frame:event_type}, coalesce(value::VARCHAR, '\N'), coalesce(value::FLOAT::VARCHAR, '\N'), {frame:props}) AS line,
  ts - INTERVAL 330 MINUTE AS occurred_at
FROM e
