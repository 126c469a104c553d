"""DuckDB reference queries for the contact jobs."""

from inboxframe.plans.shared_sql import DIRECTION_COUNTS, canonical_number, display_name

CONTACT_NAMES = f"""
SELECT DISTINCT phone_number, {display_name("messages.phone_number")} AS contact_name
FROM messages WHERE phone_number IS NOT NULL"""

_UNREAD_COUNT = """(
    SELECT count(*) FROM messages
    WHERE messages.phone_number = numbers.phone_number
      AND direction = 'incoming' AND read_at IS NULL
)"""

CONTACT_CONFLICTS = f"""
SELECT *, {_UNREAD_COUNT} AS unread_count
FROM (
    SELECT phone_number, count(*) AS contact_rows, count(DISTINCT name) AS distinct_names,
           coalesce(min(name), phone_number) AS chosen_name
    FROM contacts WHERE phone_number IS NOT NULL GROUP BY phone_number HAVING count(*) > 1
) numbers"""

UNKNOWN_SENDERS = f"""
WITH names AS (
    SELECT {canonical_number("phone_number")} AS number, min(name) AS suggested_name
    FROM contacts GROUP BY ALL
), senders AS (
    SELECT phone_number, {DIRECTION_COUNTS},
           max(received_at) FILTER (direction = 'incoming') AS last_incoming_at
    FROM messages ANTI JOIN (FROM contacts WHERE name IS NOT NULL) USING (phone_number)
    WHERE phone_number IS NOT NULL GROUP BY ALL HAVING incoming_count > 0
)
SELECT senders.*, suggested_name
FROM senders LEFT JOIN names ON number = {canonical_number("phone_number")}"""

SPLIT_CONVERSATIONS = f"""
SELECT phone_number, canonical_number, count(*) OVER (PARTITION BY canonical_number) AS spellings,
       {DIRECTION_COUNTS}, max(received_at) AS last_at
FROM (SELECT *, {canonical_number("phone_number")} AS canonical_number FROM messages)
WHERE phone_number IS NOT NULL
GROUP BY phone_number, canonical_number QUALIFY spellings > 1"""

CONTACT_GROUPS = f"""
WITH RECURSIVE names AS (
    SELECT DISTINCT phone_number, nullif(translate(
        trim(name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS name
    FROM contacts WHERE phone_number IS NOT NULL
), reach(phone_number, other) AS (
    SELECT phone_number, phone_number FROM names
    UNION
    SELECT reach.phone_number, far.phone_number
    FROM reach JOIN names near ON near.phone_number = other JOIN names far ON far.name = near.name
), numbers AS (
    SELECT phone_number, min(other) AS group_phone FROM reach GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY group_phone) AS group_size,
       (sum({_UNREAD_COUNT}) OVER (PARTITION BY group_phone))::BIGINT AS group_unread
FROM numbers"""
