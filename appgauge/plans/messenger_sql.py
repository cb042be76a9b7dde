"""DuckDB equivalents of the ``messenger`` plans that can be expressed in SQL."""

_MESSAGES_BETWEEN_USERS = "(SELECT * FROM message_actions WHERE user_id <> receiver_id)"

REPLY_RATES = f"""
SELECT time::DATE AS event_date, count(*) AS messages,
  count(DISTINCT (least(user_id, receiver_id), greatest(user_id, receiver_id))) AS conversations,
  count(wait) AS answered, count(wait) / count(*) AS reply_rate,
  quantile_cont(wait, 0.5) AS median_reply_seconds
FROM (
  SELECT m.*, CASE WHEN r.time <= m.time + INTERVAL 24 HOUR
    THEN (epoch_us(r.time) - epoch_us(m.time)) / 1e6 END AS wait
  FROM {_MESSAGES_BETWEEN_USERS} m ASOF LEFT JOIN {_MESSAGES_BETWEEN_USERS} r
    ON r.user_id = m.receiver_id AND r.receiver_id = m.user_id AND m.time < r.time)
GROUP BY ALL"""

CONNECTED_COMPONENTS = f"""
WITH RECURSIVE links AS (
  SELECT user_id AS a, receiver_id AS b FROM {_MESSAGES_BETWEEN_USERS}
  UNION SELECT receiver_id, user_id FROM {_MESSAGES_BETWEEN_USERS}),
reached(user_id, component_id) USING KEY (user_id) AS (
  SELECT DISTINCT a, a FROM links
  UNION ALL
  SELECT b, min(changed.component_id)
  FROM reached changed JOIN links ON a = changed.user_id
  JOIN recurring.reached known ON known.user_id = b
  WHERE changed.component_id < known.component_id GROUP BY b)
SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size FROM reached"""
