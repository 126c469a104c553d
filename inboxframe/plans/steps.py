"""Individual pipeline steps, each applied to full tables.

Use them to inspect intermediate results when debugging a report: which rows count as new, which
read horizon a message was compared with, or how a receipt was decoded.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from inboxframe.distributed.ranking import get_last_rows
from inboxframe.functions import display, phones
from inboxframe.functions.messages import INCOMING, THREAD_ORDER, is_new, is_unread
from inboxframe.functions.sends import is_accepted, is_approved
from inboxframe.functions.times import timestamp_literal, utc_now
from inboxframe.operators import inbox, read_state, reports, sends, threads
from inboxframe.operators.contacts import with_sender
from inboxframe.plans.log_changes import record_sends
from inboxframe.sources.inputs import read_inputs
from inboxframe.sources.message_log import MessageLog, read_messages
from inboxframe.sources.tables import resolve_output_folder, read_table, write_table

_LOG_ORDER = (*THREAD_ORDER, "phone_number")


def scan_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current message log and validate its schema."""
    return read_messages(spark, data_dir)


def scan_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the contacts table and validate its schema."""
    return read_table(spark, data_dir, "contacts")


def append_messages(
    spark: SparkSession, data_dir: str, log: str | None = None
) -> DataFrame:
    """Append successful sends to the stored log and return only the appended rows."""
    message_log = MessageLog.open(spark, data_dir, log)
    appended = record_sends(
        message_log, *read_inputs(spark, data_dir, "send_requests", "receipts")
    )
    message_log.commit()
    return appended


def write_read_state(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a plain Parquet copy of the log with all mark-read requests applied."""
    updated = read_state.mark_read_many(
        *read_inputs(spark, data_dir, "messages", "read_requests")
    )
    return write_table(
        updated, resolve_output_folder(spark, output, "write_read_state"), "messages"
    )


def filter_phone(spark: SparkSession, data_dir: str, phone: str) -> DataFrame:
    """Return all messages in one conversation."""
    return threads.filter_conversation(read_messages(spark, data_dir), phone)


def filter_direction(
    spark: SparkSession, data_dir: str, direction: str = INCOMING
) -> DataFrame:
    """Return all messages with the given direction."""
    return read_messages(spark, data_dir).filter(col("direction") == direction)


def filter_unread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all messages that have not been marked as read."""
    return read_messages(spark, data_dir).filter(is_unread())


def filter_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unread incoming messages newer than their conversation's read horizon."""
    return join_horizon(spark, data_dir).filter(is_new())


def filter_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts for conversations listed in the inbox."""
    return inbox.filter_active_conversations(_counts(spark, data_dir))


def filter_approved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all user-approved send requests."""
    return read_table(spark, data_dir, "send_requests").filter(is_approved())


def filter_accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all receipts with a successful HTTP status."""
    return read_table(spark, data_dir, "receipts").filter(is_accepted())


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the log columns displayed in threads."""
    return read_messages(spark, data_dir).select(
        "phone_number", *threads.THREAD_COLUMNS
    )


def join_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each message to its conversation's read horizon."""
    messages = read_messages(spark, data_dir)
    return inbox.with_horizon(messages, inbox.compute_read_horizons(messages))


def join_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a display name to every message, repeating it for each matching contact row."""
    return with_sender(*read_inputs(spark, data_dir, "messages", "contacts"))


def last_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp of each conversation's latest unread row."""
    return _counts(spark, data_dir).select("phone_number", "last_activity")


def unread_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unread incoming messages for each conversation with unread rows."""
    return _counts(spark, data_dir).select("phone_number", "unread_count")


def truly_new_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new messages for each conversation with unread rows."""
    return _counts(spark, data_dir).select("phone_number", "truly_new_count")


def join_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate the lines of each conversation's default-length thread into one string."""
    return reports.render_thread_texts(
        threads.latest_per_conversation(read_messages(spark, data_dir))
    )


def sort_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inbox sorted by latest activity, without writing it."""
    entries = inbox.inbox(*read_inputs(spark, data_dir, "messages", "contacts"))
    return inbox.sort_by_latest_activity(entries)


def latest_messages(
    spark: SparkSession, data_dir: str, limit: int = threads.DEFAULT_THREAD_LIMIT
) -> DataFrame:
    """Return the latest ``limit`` messages across the log, newest first."""
    return (
        _latest(spark, data_dir, limit)
        .select("recency", *_LOG_ORDER)
        .orderBy("recency")
    )


def chronological(
    spark: SparkSession, data_dir: str, limit: int = threads.DEFAULT_THREAD_LIMIT
) -> DataFrame:
    """Return the latest ``limit`` messages across the log, oldest first."""
    return (
        _latest(spark, data_dir, limit)
        .select("position", *_LOG_ORDER)
        .orderBy("position")
    )


def display_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a display name to each contact row."""
    name_col = display.display_name(col("name"), col("phone_number"))
    return scan_contacts(spark, data_dir).withColumn("display_name", name_col)


def short_code_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the target conversation's join key to each mark-read request."""
    join_key = phones.short_code_key(col("phone"))
    return read_table(spark, data_dir, "read_requests").withColumn(
        "phone_number", join_key
    )


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the preview text for each message."""
    return _select_display_columns(
        spark, data_dir, preview=display.preview(col("message"))
    )


def display_body(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each message body for display in reports."""
    return _select_display_columns(
        spark, data_dir, body=display.display_body(col("message"))
    )


def long_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each message timestamp for display in the inbox."""
    return _select_display_columns(
        spark, data_dir, time=display.format_long_time(col("received_at"))
    )


def short_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each message timestamp for display in threads."""
    return _select_display_columns(
        spark, data_dir, time=display.format_short_time(col("received_at"))
    )


def direction_arrow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the direction arrow for each message."""
    return _select_display_columns(
        spark, data_dir, arrow=display.direction_arrow(col("direction"))
    )


def unread_marker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unread marker for each message."""
    return _select_display_columns(
        spark, data_dir, marker=display.unread_marker(col("read_at"))
    )


def outbox_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gateway payload for each sendable request, without queueing it."""
    return sends.build_outbox_entries(read_table(spark, data_dir, "send_requests"))


def receipt_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each receipt into a message ID or an error."""
    return sends.decode_receipts(read_table(spark, data_dir, "receipts"))


def stamp_now(
    spark: SparkSession, data_dir: str, now: datetime | None = None
) -> DataFrame:
    """Preview the log with all unread rows marked as read at ``now`` (default: current time)."""
    return read_state.set_read_at(
        read_messages(spark, data_dir), timestamp_literal(now or utc_now())
    )


def _counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return inbox.conversation_counts(read_messages(spark, data_dir))


def _latest(spark: SparkSession, data_dir: str, limit: int) -> DataFrame:
    return get_last_rows(read_messages(spark, data_dir), [], _LOG_ORDER, limit)


def _select_display_columns(
    spark: SparkSession, data_dir: str, **columns: Column
) -> DataFrame:
    messages = read_messages(spark, data_dir)
    return messages.withColumns(columns).select("message_id", "phone_number", *columns)
