"""DuckDB SQL for the expected results of the inbox streams after all input is processed."""

from inboxframe.plans.inbox_sql import UNREAD
from inboxframe.plans.shared_sql import counts, inbox_entries
from inboxframe.plans.threads_sql import LATEST_PER_CONVERSATION
from inboxframe.plans.updates_sql import REPLAY_READ_REQUESTS

STREAM_INBOX = inbox_entries("messages")

STREAM_INBOX_WITH_READS = f"""
WITH covered AS ({REPLAY_READ_REQUESTS})
SELECT phone_number, last_activity, coalesce(unread_count, 0) AS unread_count,
       coalesce(truly_new_count, 0) AS truly_new_count
FROM (SELECT DISTINCT phone_number FROM messages WHERE direction = 'incoming')
LEFT JOIN {counts("covered")} USING (phone_number)
WHERE phone_number IS NOT NULL"""

STREAM_UNREAD = UNREAD

STREAM_THREADS = f"""
SELECT phone_number,
       row_number() OVER (PARTITION BY phone_number ORDER BY recency DESC) AS position,
       direction, message, received_at, read_at
FROM ({LATEST_PER_CONVERSATION})"""
