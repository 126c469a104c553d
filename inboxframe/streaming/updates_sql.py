"""DuckDB reference queries for the log update streams' results once all input is processed."""

from inboxframe.plans.shared_sql import inbox_entries, short_code
from inboxframe.plans.updates_sql import (
    INGEST_INCOMING,
    MARK_READ_MANY,
    RECORD_OUTGOING,
)

STREAM_MARK_READ = MARK_READ_MANY

STREAM_INGEST_INCOMING = INGEST_INCOMING

STREAM_LIVE_INBOX = f"""
WITH covered AS (
    SELECT * REPLACE (coalesce(read_at, (
        SELECT min(requested_at) FROM read_requests
        WHERE {short_code("phone")} = phone_number
          AND requested_at >= coalesce(received_at, '-infinity')
    )) AS read_at)
    FROM ({RECORD_OUTGOING} UNION ALL ({INGEST_INCOMING}))
)
{inbox_entries("covered")}"""
