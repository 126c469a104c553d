"""DuckDB reference queries for the send jobs."""

from inboxframe.functions.wording import BLOCKED
from inboxframe.plans.shared_sql import (
    try_parse_json,
    display_name,
    preview,
    seconds,
    json_string_field,
)

COMPLETE_REQUESTS = """(
    SELECT DISTINCT * FROM send_requests WHERE phone IS NOT NULL AND message IS NOT NULL
)"""
DISTINCT_RECEIPTS = "(SELECT DISTINCT * FROM receipts)"

WRITE_OUTBOX = rf"""
SELECT request_id, array_to_string([
    if(starts_with(token, '\u'), lower(token), token)
    FOR token IN regexp_extract_all(
        json_object('message', message, 'phoneNumbers', [phone])::VARCHAR, '\\u....|\\.|[^\\]+')
], '') AS payload
FROM {COMPLETE_REQUESTS} WHERE user_approved"""

DECODED_RECEIPTS = f"""
SELECT request_id,
       if(error IS NULL, coalesce({try_parse_json("body")} ->> '$.id', 'unknown'), NULL) AS message_id,
       error, completed_at
FROM (
    SELECT *, CASE
        WHEN http_status NOT BETWEEN 200 AND 299
            THEN concat('Gateway error: ', http_status, ' ', status_text)
        WHEN coalesce(json_type({try_parse_json("body")}), 'NULL') = 'NULL'
            THEN 'Invalid gateway response'
    END AS error
    FROM {DISTINCT_RECEIPTS}
)"""

SEND_OUTCOMES = f"""
SELECT request.request_id, phone, message,
       CASE WHEN phone IS NULL OR message IS NULL THEN 'invalid'
            WHEN user_approved IS NOT TRUE THEN 'blocked'
            WHEN receipt.request_id IS NULL THEN 'pending'
            WHEN error IS NOT NULL THEN 'failed' ELSE 'sent' END AS outcome,
       message_id, error, completed_at
FROM (SELECT DISTINCT * FROM send_requests) request
LEFT JOIN ({DECODED_RECEIPTS}) receipt ON receipt.request_id
    = if(user_approved AND phone IS NOT NULL AND message IS NOT NULL, request.request_id, NULL)"""

RENDER_SEND_OUTCOMES = f"""
SELECT request_id, CASE outcome
    WHEN 'blocked' THEN $${BLOCKED}$$
    WHEN 'failed' THEN 'Error: ' || error
    WHEN 'sent' THEN 'Sent to ' || {display_name("phone")} || ': "' || {preview("message")} || '"'
        || chr(10) || 'Message ID: ' || message_id
    END AS reply
FROM ({SEND_OUTCOMES}) WHERE outcome <> 'invalid'"""

SENT_CONTENT_MATCH = f"""
WITH notified AS (
    SELECT {json_string_field("payload", "messageId")} AS message_id, min(occurred_at) AS sent_at
    FROM gateway_events WHERE event_type = 'sms:sent' GROUP BY ALL
), texts AS (
    SELECT message_id, message, 'log' AS origin FROM messages WHERE direction = 'outgoing'
    UNION ALL
    SELECT {json_string_field("body", "id")}, message, 'request'
    FROM send_requests JOIN receipts USING (request_id) WHERE http_status BETWEEN 200 AND 299
), best AS (
    FROM texts WHERE message IS NOT NULL AND message_id NOT IN ('unknown', '')
    QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY origin, message DESC) = 1
)
SELECT message_id, sent_at, message, coalesce(origin, 'missing') AS origin
FROM notified LEFT JOIN best USING (message_id) WHERE message_id IS NOT NULL"""

SEND_DELIVERIES = f"""
WITH reports AS (
    SELECT {json_string_field("payload", "messageId")} AS message_id, substr(event_type, 5) AS latest,
           if(event_type = 'sms:failed', {json_string_field("payload", "reason")}, NULL) AS reason,
           min(occurred_at) FILTER (event_type = 'sms:delivered') OVER message AS delivered_at
    FROM gateway_events
    WHERE event_type IN ('sms:sent', 'sms:delivered', 'sms:failed')
      AND message_id NOT IN ('unknown', '')
    WINDOW message AS (PARTITION BY message_id)
    QUALIFY row_number() OVER (message ORDER BY occurred_at DESC NULLS LAST, event_id DESC) = 1
)
SELECT request_id, phone AS phone_number, message_id,
       coalesce(latest, if(message_id IN ('unknown', ''), 'untraceable', 'unreported')) AS state,
       reason, {seconds("completed_at", "delivered_at")} AS delivery_seconds
FROM ({SEND_OUTCOMES}) LEFT JOIN reports USING (message_id) WHERE outcome = 'sent'"""

APPROVAL_AUDIT = """
SELECT DISTINCT request_id,
       CASE WHEN request.request_id IS NULL THEN 'no_request'
            WHEN phone IS NULL OR message IS NULL THEN 'invalid_request'
            WHEN user_approved IS NOT TRUE THEN 'not_approved'
            WHEN completed_at < requested_at THEN 'before_request' END AS finding,
       phone, http_status, completed_at
FROM receipts LEFT JOIN send_requests request USING (request_id)
WHERE finding IS NOT NULL"""

BLOCKED_SEND_FOLLOWUPS = f"""
SELECT blocked.request_id, blocked.phone, blocked.requested_at,
       approved.request_id AS approved_request_id, approved.requested_at AS approved_at
FROM (FROM {COMPLETE_REQUESTS} WHERE user_approved IS NOT TRUE) blocked
LEFT JOIN (FROM {COMPLETE_REQUESTS} WHERE user_approved) approved
    ON approved.phone = blocked.phone AND approved.message = blocked.message
    AND approved.requested_at
        BETWEEN blocked.requested_at AND blocked.requested_at + INTERVAL 1 HOUR
QUALIFY row_number()
    OVER (PARTITION BY blocked.request_id ORDER BY approved_at, approved_request_id) = 1"""

DOUBLE_SENDS = f"""
SELECT request_id, phone, message, completed_at,
       lag(request_id) OVER same_text AS previous_request_id,
       lag(completed_at) OVER same_text AS previous_completed_at
FROM {COMPLETE_REQUESTS} JOIN {DISTINCT_RECEIPTS} USING (request_id)
WHERE http_status BETWEEN 200 AND 299
WINDOW same_text AS (PARTITION BY phone, message ORDER BY completed_at, request_id)
QUALIFY completed_at <= previous_completed_at + INTERVAL 300 SECOND"""

RESEND_CANDIDATES = f"""
WITH attempts AS (
    FROM {COMPLETE_REQUESTS} JOIN {DISTINCT_RECEIPTS} USING (request_id) WHERE user_approved
)
SELECT last(request_id ORDER BY requested_at, request_id) AS request_id, phone, message,
       last(http_status ORDER BY requested_at, request_id) AS http_status,
       count(*) AS open_attempts, min(requested_at) AS first_requested_at
FROM attempts own
WHERE NOT EXISTS (
    SELECT 1 FROM attempts later
    WHERE later.phone = own.phone AND later.message = own.message
      AND later.requested_at >= own.requested_at AND later.http_status BETWEEN 200 AND 299
)
GROUP BY phone, message"""

GATEWAY_HEALTH = f"""
SELECT * EXCLUDE (waits), waits[(len(waits) + 1) // 2] AS median_seconds,
       waits[(19 * len(waits) + 19) // 20] AS p95_seconds
FROM (
    SELECT date_trunc('hour', requested_at) AS hour_start, count(*) AS requests,
           count(*) FILTER (http_status BETWEEN 200 AND 299) AS accepted,
           count(*) FILTER (http_status >= 500) AS server_errors,
           count(http_status) - accepted - server_errors AS other_errors,
           count(*) - count(http_status) AS unanswered,
           list_sort(list({seconds("requested_at", "completed_at")})
               FILTER (completed_at >= requested_at)) AS waits
    FROM {COMPLETE_REQUESTS} LEFT JOIN {DISTINCT_RECEIPTS} USING (request_id)
    WHERE user_approved GROUP BY hour_start
)"""

GATEWAY_OUTAGES = f"""
WITH ordered AS (
    SELECT *, row_number() OVER (ORDER BY completed_at, request_id) AS place
    FROM {DISTINCT_RECEIPTS}
), runs AS (
    SELECT arg_min(request_id, place) AS first_request_id, min(completed_at) AS started_at,
           max(completed_at) AS ended_at, count(*) AS failures, max(place) AS last_place
    FROM (SELECT *, place - row_number() OVER (ORDER BY place) AS run
          FROM ordered WHERE http_status >= 500)
    GROUP BY run HAVING failures >= 3
)
SELECT * EXCLUDE (last_place), (
    SELECT min(completed_at) FROM ordered
    WHERE place > last_place AND http_status BETWEEN 200 AND 299
) AS recovered_at
FROM runs"""
