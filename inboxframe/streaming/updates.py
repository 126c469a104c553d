"""Streaming jobs that update the message log. Each must be the log's only writer while it runs."""

from pyspark.sql import DataFrame, SparkSession

from inboxframe.distributed.joins import filter_non_null_keys
from inboxframe.distributed.ranking import validate_limit
from inboxframe.operators.inbox import DEFAULT_FEED_LIMIT
from inboxframe.sources.log_tail import (
    RECEIVED,
    SENT,
    TIMELY_REQUESTS,
    COMPLETE_SEND_REQUESTS,
)
from inboxframe.sources.tables import read_table
from inboxframe.streaming.conversations import read_inbox
from inboxframe.streaming.log_writer import (
    LogWriter,
    build_incoming_streams,
    live_views,
)
from inboxframe.streaming.matching import build_send_matching_step
from inboxframe.streaming.runner import StreamOptions


def stream_mark_read(
    spark: SparkSession,
    data_dir: str,
    log: str | None = None,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Apply mark-read requests to the log as they arrive, and return the log.

    Each micro-batch appends its requests to the log tail without rewriting messages. The earliest
    request for a conversation takes precedence even if it arrives last, and duplicate requests
    have no effect.
    """
    writer = LogWriter(spark, data_dir, log, "mark_read", pace)
    writer.run({COMPLETE_SEND_REQUESTS: pace.read(spark, data_dir, "read_requests")})
    return writer.log.read()


def stream_ingest_incoming(
    spark: SparkSession,
    data_dir: str,
    log: str | None = None,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Append incoming messages from gateway events to the log, and return all appended rows."""
    writer = LogWriter(spark, data_dir, log, "ingest_incoming", pace)
    writer.run(
        build_incoming_streams(
            pace.read(spark, data_dir, "gateway_events"), writer.known()
        )
    )
    return writer.log.with_log_columns(writer.log.tail.history(RECEIVED))


def stream_live_inbox(
    spark: SparkSession,
    data_dir: str,
    log: str | None = None,
    pace: StreamOptions = StreamOptions(),
    limit: int = DEFAULT_FEED_LIMIT,
) -> DataFrame:
    """Maintain the log, inbox and feed from gateway events, receipts and mark-read requests.

    One query writes the log and a second tails it to update the inbox and feed, so both always
    reflect the log as of a micro-batch boundary. Neither depends on arrival order: a mark-read
    request applies to all messages up to its timestamp, including late ones, and sends and
    receipts are buffered until matched.
    Returns the inbox. Use ``live_views`` to read the inbox and feed while the job is running.
    """
    limit = validate_limit(limit)
    contacts = read_table(spark, data_dir, "contacts")
    input_tables = ("gateway_events", "send_requests", "receipts", "read_requests")
    events, send_requests, receipts, read_requests = (
        pace.read(spark, data_dir, name) for name in input_tables
    )
    writer = LogWriter(spark, data_dir, log, "live_inbox", pace)
    existing_df = writer.known()
    matching_step = build_send_matching_step(
        send_requests,
        receipts,
        recorded=filter_non_null_keys(existing_df, ["request_id"]),
    )
    writer.run(
        build_incoming_streams(events, existing_df)
        | {SENT: matching_step, TIMELY_REQUESTS: read_requests},
        feed_limit=limit,
    )
    return read_inbox(live_views(spark, writer.log.tables.location), contacts)
