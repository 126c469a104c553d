"""DuckDB reference queries for the log update jobs."""

from inboxframe.plans import examples
from inboxframe.plans.sends_sql import SEND_OUTCOMES
from inboxframe.plans.shared_sql import (
    counts,
    inbox_entries,
    display_name,
    short_code,
    json_string_field,
)


def build_mark_read_sql(read_at_expr: str) -> str:
    """Return a log query that marks unread rows as read at ``read_at_expr``, unless it is null."""
    return f"""
        SELECT * EXCLUDE (stamp) REPLACE (
            coalesce(read_at, stamp) AS read_at,
            if(read_at IS NULL AND stamp IS NOT NULL, 'read', status) AS status)
        FROM (SELECT *, {read_at_expr} AS stamp FROM messages)"""


MARK_READ = build_mark_read_sql(f"""
    if(phone_number = {short_code(repr(examples.MARK_READ_PHONE))},
       TIMESTAMP '{examples.NOW}', NULL)""")

MARK_READ_MANY = build_mark_read_sql(f"""(
    SELECT min(requested_at) FROM read_requests WHERE {short_code("phone")} = phone_number
)""")

REPLAY_READ_REQUESTS = build_mark_read_sql(f"""(
    SELECT min(requested_at) FROM read_requests
    WHERE {short_code("phone")} = phone_number
      AND requested_at >= coalesce(received_at, '-infinity')
)""")

RENDER_MARK_READ = f"""
SELECT phone, requested_at,
       'Marked conversation with ' || {display_name("phone")} || ' as read.' AS reply
FROM read_requests WHERE phone IS NOT NULL"""

SENT_MESSAGES = f"""
SELECT request_id, message_id, 'outgoing' AS direction, phone AS phone_number, message,
       completed_at AS received_at, NULL::TIMESTAMP AS read_at, NULL::VARCHAR AS status,
       'phone' AS source
FROM ({SEND_OUTCOMES}) WHERE outcome = 'sent'"""

RECORD_OUTGOING = (
    f"FROM messages UNION ALL SELECT * EXCLUDE (request_id) FROM ({SENT_MESSAGES})"
)

INGEST_INCOMING = f"""
WITH announced AS (
    SELECT {json_string_field("payload", "messageId")} AS message_id, 'incoming' AS direction,
           {json_string_field("payload", "phoneNumber")} AS phone_number,
           {json_string_field("payload", "message")} AS message, occurred_at AS received_at,
           NULL::TIMESTAMP AS read_at, NULL::VARCHAR AS status, 'phone' AS source, event_id
    FROM gateway_events WHERE event_type = 'sms:received'
)
SELECT * EXCLUDE (event_id) FROM announced ANTI JOIN messages USING (message_id, phone_number)
WHERE message_id IS NOT NULL AND phone_number IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY message_id, phone_number ORDER BY event_id) = 1"""

APPLY_REQUESTS_REFRESH_INBOX = f"""
WITH updated AS ({MARK_READ_MANY} UNION ALL SELECT * EXCLUDE (request_id) FROM ({SENT_MESSAGES}))
{inbox_entries("updated")}"""

COMPACT_LOG = "SELECT * FROM messages"

ARCHIVE_LOG = f"""
SELECT *, if(read_at IS NOT NULL AND received_at < TIMESTAMP '{examples.ARCHIVE_CUT}' AND (
    SELECT count(*) >= 50
       AND (own.direction IS DISTINCT FROM 'outgoing' OR bool_or(later.direction = 'outgoing'))
    FROM messages later
    WHERE later.phone_number = own.phone_number AND later.received_at > own.received_at
), 'archive', 'live') AS tier
FROM messages own"""

REPAIR_READ_HORIZONS = f"""
WITH reported AS (
    SELECT {json_string_field("payload", "messageId")} AS message_id, 'outgoing' AS direction,
           {json_string_field("payload", "phoneNumber")} AS phone_number,
           min(occurred_at) AS received_at, true AS is_added
    FROM gateway_events WHERE event_type = 'sms:sent' GROUP BY ALL
), repaired AS (
    FROM messages UNION ALL BY NAME
    FROM reported ANTI JOIN messages USING (message_id, direction, phone_number)
    WHERE message_id IS NOT NULL AND phone_number IS NOT NULL
), horizons AS (
    SELECT phone_number, count(is_added) AS added_count,
           max(received_at) FILTER (is_added IS NULL) AS horizon_before,
           max(received_at) AS horizon_after
    FROM repaired WHERE direction = 'outgoing' GROUP BY ALL
)
SELECT horizons.*, coalesce(old.truly_new_count, 0) AS new_before,
       coalesce(mended.truly_new_count, 0) AS new_after
FROM horizons
LEFT JOIN {counts("messages")} old USING (phone_number)
LEFT JOIN {counts("repaired")} mended USING (phone_number)
WHERE added_count > 0"""
