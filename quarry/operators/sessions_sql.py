"""Reference SQL for user sessions."""

USER_SESSIONS_SQL = """
WITH counted AS (
  SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
), gaps AS (
  SELECT user_id, ts,
         ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 30 MINUTE AS fresh
  FROM counted
), numbered AS (
  SELECT user_id, ts,
         count(*) FILTER (WHERE fresh) OVER (PARTITION BY user_id ORDER BY ts) AS number
  FROM gaps
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events
FROM numbered
GROUP BY user_id, number
"""
