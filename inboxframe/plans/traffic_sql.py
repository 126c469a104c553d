"""DuckDB reference queries for the exact traffic jobs."""

from inboxframe.functions.segments import GSM7_NON_ASCII_CHARS
from inboxframe.plans.shared_sql import DIRECTION_COUNTS, display_name

TRAFFIC_ROLLUP = f"""
SELECT ['day', 'month', NULL, 'total'][grouping(month, day) + 1] AS grain,
       coalesce(day, month, 'all') AS period, count(*) AS message_count, {DIRECTION_COUNTS},
       count(*) FILTER (direction = 'incoming' AND read_at IS NULL) AS unread_count,
       count(DISTINCT phone_number) AS conversations
FROM (
    SELECT *, coalesce(strftime(received_at, '%Y-%m'), '?') AS month,
           coalesce(strftime(received_at, '%Y-%m-%d'), '?') AS day
    FROM messages
)
GROUP BY ROLLUP (month, day)"""

TOP_CONTACTS_BY_MONTH = f"""
WITH monthly AS (
    SELECT date_trunc('month', received_at)::DATE AS month_start, phone_number,
           count(*) AS message_count
    FROM messages WHERE phone_number IS NOT NULL AND received_at IS NOT NULL GROUP BY ALL
)
SELECT month_start,
       row_number() OVER (PARTITION BY month_start ORDER BY message_count DESC, phone_number)
           AS position,
       phone_number, {display_name("own.phone_number")} AS contact_name, message_count,
       message_count / sum(message_count) OVER (PARTITION BY month_start) AS share,
       coalesce((
           SELECT message_count FROM monthly
           WHERE phone_number = own.phone_number
             AND month_start = own.month_start - INTERVAL 1 MONTH
       ), 0) AS previous_count
FROM monthly own QUALIFY position <= 10"""

# Multipart messages are packed one character at a time. A character that would cross a segment
# boundary starts the next segment.
SEGMENT_USAGE = rf"""
WITH measured AS (
    SELECT *, NOT regexp_full_match(message, '[\n\r\f -_a-~{GSM7_NON_ASCII_CHARS}]*') AS is_wide,
           if(is_wide, 67, 153) AS chained,
           [1 + if(is_wide, ord(letter) > 65535, contains(chr(12) || '^{{}}[]~|\€', letter))::INT
            FOR letter IN regexp_extract_all(message, '(?s).')] AS units
    FROM messages WHERE message IS NOT NULL AND direction IN ('incoming', 'outgoing')
)
SELECT phone_number, direction, date_trunc('month', received_at)::DATE AS month_start,
       count(*) AS message_count, count(*) FILTER (is_wide) AS wide_count,
       sum(CASE WHEN coalesce(list_sum(units), 0) <= if(is_wide, 70, 160) THEN 1 ELSE ceil(
           list_reduce(units, lambda used, size:
               used + size + (used % chained + size > chained)::INT) / chained
       ) END)::BIGINT AS segment_count
FROM measured GROUP BY ALL"""
