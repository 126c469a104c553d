"""DuckDB reference queries for the inbox jobs."""

from inboxframe.plans import examples
from inboxframe.plans.shared_sql import (
    BODY,
    SHORT_TIME,
    canonical_number,
    counts,
    with_is_new,
    inbox_entries,
)

INBOX = f"""
SELECT row_number() OVER (
           ORDER BY last_activity DESC NULLS FIRST, phone_number NULLS FIRST,
                    contact_name NULLS FIRST
       ) AS position, *
FROM ({inbox_entries("messages")})"""

RENDER_INBOX = f"""
WITH entries AS ({INBOX})
SELECT position + 2 AS line_no,
       '- **' || coalesce(contact_name, 'null') || '**: ' || truly_new_count || ' new | last: '
           || coalesce(strftime(last_activity, '%Y-%m-%d %H:%M'), '?') AS line
FROM entries
UNION ALL
SELECT 1, if(count(*) > 0, '# Active Conversations', 'No unread conversations.') FROM entries
UNION ALL
SELECT 2, '' FROM entries WHERE position = 1"""

FULL_FEED = f"""
SELECT row_number() OVER (
           ORDER BY received_at DESC NULLS FIRST, message_id DESC NULLS FIRST,
                    coalesce(name, phone_number) DESC NULLS FIRST, phone_number DESC NULLS FIRST,
                    message DESC NULLS FIRST
       ) AS position,
       coalesce(name, phone_number) AS sender, phone_number, message, received_at
FROM {with_is_new("messages")} LEFT JOIN contacts USING (phone_number)
WHERE is_new"""

UNREAD = f"SELECT * FROM ({FULL_FEED}) WHERE position <= 30"

RENDER_UNREAD = f"""
SELECT coalesce('# Unread Messages' || chr(10) || string_agg(
           CASE WHEN sender IS NOT DISTINCT FROM above THEN ''
                ELSE if(above <> '', chr(10), '') || chr(10)
                    || '**' || coalesce(sender, 'null') || '**'
           END || chr(10) || '  [' || {SHORT_TIME} || '] ' || {BODY}, '' ORDER BY position
       ), 'No unread messages.') AS report
FROM (SELECT *, lag(sender) OVER (ORDER BY position) AS above FROM ({UNREAD}))"""

SENDER_RUNS = f"""
SELECT position,
       count(*) FILTER (position = 1 OR sender IS DISTINCT FROM above)
           OVER (ORDER BY position) AS run_id,
       sender, phone_number, message, received_at
FROM (SELECT *, lag(sender) OVER (ORDER BY position) AS above FROM ({FULL_FEED}))"""

UNIFIED_INBOX = f"""
WITH respelled AS (
    SELECT * REPLACE ({canonical_number("phone_number")} AS phone_number)
    FROM messages WHERE messages.phone_number IS NOT NULL
), names AS (
    SELECT {canonical_number("phone_number")} AS number, min(name) AS name FROM contacts GROUP BY ALL
)
SELECT phone_number AS canonical_number, coalesce(name, phone_number) AS contact_name,
       last_activity, unread_count, truly_new_count
FROM {counts("respelled")} LEFT JOIN names ON number = phone_number
WHERE unread_count > 0"""

READ_HORIZONS = """
SELECT DISTINCT ON (phone_number) phone_number, received_at AS last_sent_at
FROM messages WHERE direction = 'outgoing'
ORDER BY phone_number, received_at DESC NULLS LAST"""

MESSAGE_STATES = f"""
SELECT message_id, direction, phone_number, received_at, last_sent_at,
       CASE WHEN read_at IS NOT NULL THEN 'read'
            WHEN direction IS DISTINCT FROM 'incoming' THEN 'unreviewed'
            WHEN is_new THEN 'new' ELSE 'seen' END AS state
FROM {with_is_new("messages")} LEFT JOIN ({READ_HORIZONS}) USING (phone_number)"""

_AS_OF_TIMESTAMPS = ", ".join(
    f"(TIMESTAMP '{timestamp}')" for timestamp in examples.MONTH_STARTS
)

INBOX_AS_OF = f"""
WITH existing AS (
    SELECT *, max(received_at) FILTER (direction = 'outgoing' AND phone_number IS NOT NULL)
                  OVER (PARTITION BY as_of, phone_number) AS horizon
    FROM messages JOIN (VALUES {_AS_OF_TIMESTAMPS}) moments(as_of) ON received_at <= as_of
)
SELECT as_of, phone_number, max(received_at) AS last_activity,
       count(*) FILTER (direction = 'incoming') AS unread_count,
       count(*) FILTER (direction = 'incoming' AND received_at > coalesce(horizon, '-infinity'))
           AS truly_new_count
FROM existing WHERE read_at IS NULL OR read_at > as_of
GROUP BY ALL HAVING unread_count > 0"""

DAILY_BACKLOG = f"""
WITH days AS (
    SELECT start::DATE AS day, start + INTERVAL 1 DAY AS cut
    FROM generate_series(
        TIMESTAMP '{examples.FIRST_DAY}', TIMESTAMP '{examples.LAST_DAY}', INTERVAL 1 DAY
    ) starts(start)
), dated AS (
    SELECT * FROM messages WHERE phone_number IS NOT NULL AND received_at IS NOT NULL
), incoming AS (
    SELECT own.*, reply.received_at AS replied_at
    FROM (FROM dated WHERE direction = 'incoming') own
    ASOF LEFT JOIN (FROM dated WHERE direction = 'outgoing') reply
        ON own.phone_number = reply.phone_number AND own.received_at <= reply.received_at
)
SELECT day, count(received_at) AS unread_count,
       count(received_at) FILTER (coalesce(replied_at, 'infinity') >= cut) AS truly_new_count,
       count(DISTINCT phone_number) AS conversations
FROM days LEFT JOIN incoming ON received_at < cut AND coalesce(read_at, 'infinity') >= cut
GROUP BY day"""
