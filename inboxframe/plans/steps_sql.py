"""DuckDB reference queries for the individual pipeline steps."""

from inboxframe.plans import (
    examples,
    inbox_sql,
    sends_sql,
    shared_sql,
    threads_sql,
    updates_sql,
)
from inboxframe.plans.shared_sql import (
    ARROW,
    BODY,
    NEWEST_FIRST,
    STAR,
    counts,
    with_is_new,
)

SCAN_MESSAGES = "SELECT * FROM messages"
SCAN_CONTACTS = "SELECT * FROM contacts"
APPEND_MESSAGES = f"SELECT * EXCLUDE (request_id) FROM ({updates_sql.SENT_MESSAGES})"
WRITE_READ_STATE = updates_sql.MARK_READ_MANY

FILTER_PHONE = f"SELECT * FROM messages WHERE phone_number = '{examples.THREAD_PHONE}'"
FILTER_DIRECTION = "SELECT * FROM messages WHERE direction = 'incoming'"
FILTER_UNREAD = "SELECT * FROM messages WHERE read_at IS NULL"
FILTER_NEW = f"""
SELECT * EXCLUDE (is_new)
FROM {with_is_new("messages")} LEFT JOIN ({inbox_sql.READ_HORIZONS}) USING (phone_number)
WHERE is_new"""
FILTER_ACTIVE = f"SELECT * FROM {counts('messages')} WHERE unread_count > 0"
FILTER_APPROVED = "SELECT * FROM send_requests WHERE user_approved"
FILTER_ACCEPTED = "SELECT * FROM receipts WHERE http_status BETWEEN 200 AND 299"
PROJECT_COLUMNS = (
    "SELECT phone_number, direction, message, received_at, read_at FROM messages"
)

JOIN_HORIZON = (
    f"SELECT * FROM messages LEFT JOIN ({inbox_sql.READ_HORIZONS}) USING (phone_number)"
)
JOIN_CONTACTS = """
SELECT messages.*, coalesce(name, phone_number) AS sender
FROM messages LEFT JOIN contacts USING (phone_number)"""

LAST_ACTIVITY = f"SELECT phone_number, last_activity FROM {counts('messages')}"
UNREAD_COUNT = f"SELECT phone_number, unread_count FROM {counts('messages')}"
TRULY_NEW_COUNT = f"SELECT phone_number, truly_new_count FROM {counts('messages')}"
JOIN_LINES = f"""
SELECT phone_number, string_agg(
    {ARROW} || ' [' || {shared_sql.SHORT_TIME} || ']' || {STAR} || ' ' || {BODY}, chr(10)
    ORDER BY recency DESC) AS text
FROM ({threads_sql.LATEST_PER_CONVERSATION}) GROUP BY phone_number"""

SORT_BY_ACTIVITY = inbox_sql.INBOX
LATEST_MESSAGES = f"""
SELECT row_number() OVER (ORDER BY {NEWEST_FIRST}, phone_number DESC NULLS FIRST) AS recency,
       received_at, message_id, direction, message, read_at, phone_number
FROM messages QUALIFY recency <= 50"""
CHRONOLOGICAL = f"""
SELECT row_number() OVER (ORDER BY recency DESC) AS position, * EXCLUDE (recency)
FROM ({LATEST_MESSAGES})"""

_DISPLAY_QUERY_TEMPLATE = "SELECT message_id, phone_number, {} AS {} FROM messages"

DISPLAY_NAME = "SELECT *, coalesce(name, phone_number) AS display_name FROM contacts"
SHORT_CODE_KEY = (
    f"SELECT *, {shared_sql.short_code('phone')} AS phone_number FROM read_requests"
)
PREVIEW = _DISPLAY_QUERY_TEMPLATE.format(shared_sql.preview("message"), "preview")
DISPLAY_BODY = _DISPLAY_QUERY_TEMPLATE.format(BODY, "body")
LONG_TIME = _DISPLAY_QUERY_TEMPLATE.format(shared_sql.LONG_TIME, "time")
SHORT_TIME = _DISPLAY_QUERY_TEMPLATE.format(shared_sql.SHORT_TIME, "time")
DIRECTION_ARROW = _DISPLAY_QUERY_TEMPLATE.format(ARROW, "arrow")
UNREAD_MARKER = _DISPLAY_QUERY_TEMPLATE.format(STAR, "marker")
OUTBOX_PAYLOAD = sends_sql.WRITE_OUTBOX
RECEIPT_ID = sends_sql.DECODED_RECEIPTS
STAMP_NOW = updates_sql.build_mark_read_sql(f"TIMESTAMP '{examples.NOW}'")
