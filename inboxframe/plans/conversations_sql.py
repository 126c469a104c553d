"""DuckDB reference queries for the conversation jobs."""

from inboxframe.plans import examples
from inboxframe.plans.shared_sql import (
    BODY,
    DIRECTION_COUNTS,
    canonical_number,
    display_name,
    preview,
    seconds,
)

_VALID_MESSAGES = """(
    FROM messages WHERE phone_number IS NOT NULL AND received_at IS NOT NULL
      AND direction IN ('incoming', 'outgoing')
)"""

CONVERSATION_SUMMARY = f"""
SELECT phone_number, {display_name("messages.phone_number")} AS contact_name, count(*) AS message_count,
       {DIRECTION_COUNTS},
       count(*) FILTER (direction = 'incoming' AND read_at IS NULL) AS unread_count,
       min(received_at) AS first_at, max(received_at) AS last_at,
       first({preview(BODY)}
           ORDER BY received_at DESC, message_id DESC NULLS FIRST, message DESC NULLS FIRST
       ) FILTER (received_at IS NOT NULL) AS last_preview
FROM messages WHERE phone_number IS NOT NULL GROUP BY phone_number"""

REPLY_TIMES = f"""
SELECT own.message_id, own.phone_number, own.received_at, reply.received_at AS replied_at,
       {seconds("own.received_at", "reply.received_at")} AS wait_seconds
FROM (FROM {_VALID_MESSAGES} WHERE direction = 'incoming') own
ASOF LEFT JOIN (FROM {_VALID_MESSAGES} WHERE direction = 'outgoing') reply
    ON own.phone_number = reply.phone_number AND own.received_at <= reply.received_at"""

REPLY_TIME_BY_CONTACT = f"""
WITH answered AS (
    SELECT phone_number, {seconds("min(received_at)", "replied_at")} AS wait
    FROM ({REPLY_TIMES}) WHERE replied_at IS NOT NULL GROUP BY phone_number, replied_at
)
SELECT phone_number, {display_name("numbers.phone_number")} AS contact_name, len(sorted) AS waits,
       sorted[(waits + 1) // 2] AS median_seconds, sorted[(9 * waits + 9) // 10] AS p90_seconds,
       sorted[waits] AS max_seconds
FROM (SELECT phone_number, list(wait ORDER BY wait) AS sorted FROM answered GROUP BY ALL) numbers"""

CONVERSATION_SESSIONS = f"""
WITH gaps AS (
    SELECT *, lag(received_at) OVER (PARTITION BY phone_number ORDER BY received_at) AS previous_at
    FROM {_VALID_MESSAGES}
), sessions AS (
    SELECT *, max(received_at)
        FILTER (previous_at IS NULL OR received_at > previous_at + INTERVAL 30 MINUTE)
        OVER (PARTITION BY phone_number ORDER BY received_at) AS started_at
    FROM gaps
)
SELECT phone_number, started_at, max(received_at) AS ended_at, {DIRECTION_COUNTS},
       min(direction) FILTER (received_at = started_at) AS opened_by
FROM sessions GROUP BY phone_number, started_at"""

WAITING_CONVERSATIONS = f"""
WITH past AS (FROM {_VALID_MESSAGES} WHERE received_at <= TIMESTAMP '{examples.NOW}'),
unanswered AS (
    SELECT *, 'us' AS owed_by FROM past own WHERE direction = 'incoming' AND NOT EXISTS (
        FROM past WHERE phone_number = own.phone_number AND direction = 'outgoing'
          AND received_at >= own.received_at)
    UNION ALL
    SELECT *, 'them' FROM past own WHERE direction = 'outgoing' AND NOT EXISTS (
        FROM past WHERE phone_number = own.phone_number AND direction = 'incoming'
          AND received_at > own.received_at)
)
SELECT phone_number, {display_name("unanswered.phone_number")} AS contact_name, owed_by,
       min(received_at) AS waiting_since, count(*) AS unanswered_count
FROM unanswered GROUP BY phone_number, owed_by
HAVING waiting_since + INTERVAL 24 HOUR < TIMESTAMP '{examples.NOW}'"""

IGNORED_OPT_OUTS = f"""
WITH keyed AS (
    SELECT *, {canonical_number("phone_number")} AS canonical_number,
           if(direction = 'outgoing', lower(trim(message, ' ')), NULL) AS keyword
    FROM {_VALID_MESSAGES}
), resumed AS (
    SELECT *, max(received_at) FILTER (keyword IN ('start', 'unstop'))
              OVER (PARTITION BY canonical_number) AS opted_in_at
    FROM keyed
), marked AS (
    SELECT *, min(received_at) FILTER (
        keyword IN ('stop', 'stopall', 'unsubscribe', 'cancel', 'end', 'quit')
        AND (opted_in_at IS NULL OR received_at > opted_in_at)
    ) OVER (PARTITION BY canonical_number) AS opted_out_at
    FROM resumed
)
SELECT canonical_number, opted_out_at, count(*) AS messages_since,
       max(received_at) AS last_incoming_at
FROM marked WHERE direction = 'incoming' AND received_at > opted_out_at + INTERVAL 24 HOUR
GROUP BY ALL"""
