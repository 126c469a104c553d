"""DuckDB reference queries for the thread jobs."""

from inboxframe.plans import examples
from inboxframe.plans.calls_sql import ROUTE_TOOL_CALLS
from inboxframe.plans.shared_sql import (
    ARROW,
    BODY,
    LONG_TIME,
    NEWEST_FIRST,
    OLDEST_FIRST,
    SHORT_TIME,
    STAR,
    display_name,
)

THREAD = f"""
SELECT row_number() OVER (ORDER BY {OLDEST_FIRST}) AS position,
       direction, message, received_at, read_at
FROM (FROM messages WHERE phone_number = '{examples.THREAD_PHONE}'
      ORDER BY {NEWEST_FIRST} LIMIT 50)"""

_LIMITS = """(
    SELECT phone, max(coalesce(max_messages, 50)) AS size FROM thread_requests
    WHERE phone IS NOT NULL AND coalesce(max_messages, 0) >= 0 GROUP BY phone
)"""

_BY_RECENCY = f"""(
    SELECT *, row_number() OVER (PARTITION BY phone_number ORDER BY {NEWEST_FIRST}) AS recency
    FROM messages WHERE phone_number IS NOT NULL
)"""

THREADS = f"""
SELECT phone_number,
       row_number() OVER (PARTITION BY phone_number ORDER BY recency DESC) AS position,
       direction, message, received_at, read_at
FROM {_BY_RECENCY} JOIN {_LIMITS} ON phone = phone_number AND recency <= size"""

RENDER_THREADS = f"""
WITH texts AS (
    SELECT phone_number AS phone, string_agg(
        {ARROW} || ' [' || {SHORT_TIME} || ']' || {STAR} || ' ' || {BODY} || chr(10), ''
        ORDER BY position) AS text
    FROM ({THREADS}) GROUP BY phone_number
)
SELECT phone, coalesce(
    '# Thread with ' || {display_name("phone")} || chr(10) || chr(10) || text || chr(10) || '* = unread',
    'No messages with ' || {display_name("phone")}) AS report
FROM {_LIMITS} LEFT JOIN texts USING (phone)"""

LATEST_PER_CONVERSATION = f"""
SELECT phone_number, recency, message_id, direction, message, received_at, read_at
FROM {_BY_RECENCY} WHERE recency <= 50"""

EXPORT_TRANSCRIPTS = f"""
SELECT phone_number,
       row_number() OVER (PARTITION BY phone_number ORDER BY {OLDEST_FIRST}) AS line_no,
       {ARROW} || ' [' || {LONG_TIME} || ']' || {STAR} || ' ' || {BODY} AS line
FROM messages WHERE phone_number IS NOT NULL"""

THREADS_AT_CALL_TIME = f"""
WITH seen AS (
    SELECT call_id, max_messages, messages.*
    FROM ({ROUTE_TOOL_CALLS}) routed JOIN tool_calls USING (call_id, tool)
    JOIN messages ON phone_number = phone AND received_at <= called_at
    WHERE tool = 'get_thread'
), kept AS (
    FROM seen
    QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY {NEWEST_FIRST}) <= max_messages
)
SELECT call_id, row_number() OVER (PARTITION BY call_id ORDER BY {OLDEST_FIRST}) AS position,
       direction, message, received_at
FROM kept"""

SEARCH_MESSAGES = f"""
SELECT message_id, direction, phone_number, message, received_at,
       if(phone_number IS NULL, NULL, lag(message) OVER thread) AS previous_message,
       if(phone_number IS NULL, NULL, lead(message) OVER thread) AS next_message
FROM messages
WINDOW thread AS (PARTITION BY phone_number ORDER BY {OLDEST_FIRST})
QUALIFY contains(
    translate(message, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '{examples.SEARCH_TERM}'
)"""
