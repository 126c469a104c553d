"""DuckDB reference queries for the tool call jobs."""

from inboxframe.plans.shared_sql import try_parse_json, short_code, json_string_field

ROUTE_TOOL_CALLS = f"""
WITH parsed AS (
    SELECT *, {try_parse_json("coalesce(arguments, '{}')")} AS doc FROM tool_calls
), decoded AS (
    SELECT call_id, tool, json_type(doc) AS kind,
           {json_string_field("arguments", "phone")} AS phone,
           {json_string_field("arguments", "message")} AS message,
           CASE WHEN json_type(doc, '$.user_approved') = 'BOOLEAN'
                THEN (doc ->> '$.user_approved') = 'true' END AS approved,
           CASE WHEN NOT json_exists(doc, '$.limit') THEN if(tool = 'get_thread', 50, 30)
                WHEN json_type(doc, '$.limit') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                     AND try_cast(doc ->> '$.limit' AS DOUBLE) % 1 = 0
                THEN try_cast(doc ->> '$.limit' AS BIGINT) END AS size
    FROM parsed
), checked AS (
    SELECT *, CASE
        WHEN tool IS NULL OR tool NOT IN (
            'send_sms', 'get_conversations', 'get_thread', 'mark_read', 'get_unread'
        ) THEN 'unknown_tool'
        WHEN kind IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
        WHEN CASE tool
            WHEN 'send_sms' THEN phone IS NOT NULL AND message IS NOT NULL AND approved IS NOT NULL
            WHEN 'get_thread' THEN phone IS NOT NULL AND size >= 0
            WHEN 'mark_read' THEN phone IS NOT NULL
            WHEN 'get_unread' THEN size >= 0
            ELSE true END THEN 'ok'
        ELSE 'bad_arguments' END AS verdict
    FROM decoded
)
SELECT call_id, tool, verdict,
       if(verdict = 'ok' AND tool IN ('send_sms', 'get_thread', 'mark_read'), phone, NULL) AS phone,
       if(verdict = 'ok' AND tool = 'send_sms', message, NULL) AS message,
       if(verdict = 'ok' AND tool = 'send_sms', approved, NULL) AS user_approved,
       if(verdict = 'ok' AND tool IN ('get_thread', 'get_unread'), size, NULL) AS max_messages
FROM checked"""

INBOX_CHANGES = f"""
WITH calls AS (
    SELECT routed.*, called_at, row_number() OVER (ORDER BY called_at, call_id) AS step
    FROM ({ROUTE_TOOL_CALLS}) routed JOIN tool_calls USING (call_id) WHERE verdict = 'ok'
), log AS (
    SELECT phone_number, direction, received_at, read_at FROM messages
    WHERE phone_number IS NOT NULL
    UNION ALL
    SELECT phone, 'outgoing', completed_at, NULL
    FROM calls JOIN (SELECT DISTINCT * FROM call_receipts) USING (call_id)
    WHERE user_approved AND http_status BETWEEN 200 AND 299
      AND json_type({try_parse_json("body")}) <> 'NULL'
), marked AS (
    SELECT *, (
        SELECT min(step) FROM calls
        WHERE tool = 'mark_read' AND {short_code("phone")} = phone_number
          AND called_at >= coalesce(received_at, '-infinity')
    ) AS mark_step
    FROM log
), seen AS (
    SELECT call_id, step, phone_number, direction, received_at,
           coalesce(read_at > called_at, true) AND coalesce(mark_step > step, true) AS is_unread,
           max(received_at) FILTER (direction = 'outgoing')
               OVER (PARTITION BY step, phone_number) AS horizon
    FROM calls JOIN marked ON called_at >= coalesce(received_at, '-infinity')
    WHERE tool = 'get_conversations'
), counted AS (
    SELECT call_id, step, phone_number,
           count(*) FILTER (is_unread AND direction = 'incoming') AS unread_count,
           count(*) FILTER (is_unread AND direction = 'incoming'
                            AND (horizon IS NULL OR received_at > horizon)) AS truly_new_count,
           if(unread_count > 0, max(received_at) FILTER (is_unread), NULL) AS last_activity
    FROM seen GROUP BY call_id, step, phone_number
)
SELECT * EXCLUDE (step) FROM counted
WINDOW earlier AS (PARTITION BY phone_number ORDER BY step)
QUALIFY unread_count <> lag(unread_count, 1, 0) OVER earlier
     OR truly_new_count <> lag(truly_new_count, 1, 0) OVER earlier
     OR last_activity IS DISTINCT FROM lag(last_activity) OVER earlier"""
