"""DuckDB reference queries for the send streams' results once all input is processed."""

from inboxframe.plans.sends_sql import (
    COMPLETE_REQUESTS,
    DISTINCT_RECEIPTS,
    WRITE_OUTBOX,
)
from inboxframe.plans.shared_sql import json_string_field
from inboxframe.plans.updates_sql import SENT_MESSAGES

STREAM_OUTBOX = WRITE_OUTBOX

STREAM_RECORD_OUTGOING = SENT_MESSAGES

STREAM_DELIVERY_STATUS = f"""
SELECT message_id, substr(event_type, 5) AS state, occurred_at AS state_at,
       if(event_type = 'sms:failed', {json_string_field("payload", "reason")}, NULL) AS reason,
       min(occurred_at) FILTER (event_type = 'sms:sent') OVER message AS sent_at,
       min(occurred_at) FILTER (event_type = 'sms:delivered') OVER message AS delivered_at
FROM (SELECT *, {json_string_field("payload", "messageId")} AS message_id FROM gateway_events)
WHERE event_type IN ('sms:sent', 'sms:delivered', 'sms:failed') AND message_id IS NOT NULL
WINDOW message AS (PARTITION BY message_id)
QUALIFY row_number() OVER (message ORDER BY occurred_at DESC NULLS LAST, event_id DESC) = 1"""

STREAM_SEND_TIMEOUTS = f"""
SELECT request_id, phone, requested_at, completed_at
FROM {COMPLETE_REQUESTS} LEFT JOIN {DISTINCT_RECEIPTS} USING (request_id)
WHERE user_approved AND coalesce(completed_at, 'infinity') > requested_at + INTERVAL 30 SECOND"""
