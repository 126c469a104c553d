"""DuckDB SQL for the expected results of the monitoring streams after all input is processed."""

from inboxframe.plans.shared_sql import DIRECTION_COUNTS

STREAM_HOURLY_TRAFFIC = f"""
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS message_count, {DIRECTION_COUNTS},
       count(DISTINCT phone_number) AS conversations
FROM messages WHERE received_at IS NOT NULL GROUP BY hour_start"""

STREAM_OVERDUE_MESSAGES = """
WITH dated AS (
    SELECT *, received_at + INTERVAL 24 HOUR AS due_at
    FROM messages WHERE phone_number IS NOT NULL AND received_at IS NOT NULL
)
SELECT phone_number, received_at, due_at, count(*) AS overdue_count
FROM dated own
WHERE direction = 'incoming' AND due_at < (SELECT max(received_at) FROM dated)
  AND coalesce(read_at, 'infinity') > due_at
  AND NOT EXISTS (
      FROM dated WHERE phone_number = own.phone_number AND direction = 'outgoing'
        AND received_at BETWEEN own.received_at AND own.due_at)
GROUP BY ALL"""
