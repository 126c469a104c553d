"""Jobs that build the inbox and report on unread messages."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from inboxframe.distributed.checkpoints import checkpoint
from inboxframe.operators import history, reports
from inboxframe.operators import inbox as operators
from inboxframe.operators.inbox import DEFAULT_FEED_LIMIT
from inboxframe.sources.inputs import read_inputs
from inboxframe.sources.message_log import read_messages
from inboxframe.sources.tables import resolve_output_folder, write_table


def inbox(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """List every conversation with unread incoming messages, latest activity first."""
    entries = _ranked_inbox(spark, data_dir)
    return write_table(entries, resolve_output_folder(spark, output, "inbox"), "inbox")


def render_inbox(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the inbox as Markdown. Concatenate the part files in name order to get the report."""
    lines = reports.render_inbox(_ranked_inbox(spark, data_dir))
    lines.select("line").write.text(
        f"{resolve_output_folder(spark, output, 'render_inbox')}/inbox_report"
    )
    return lines


def unread(
    spark: SparkSession, data_dir: str, limit: int = DEFAULT_FEED_LIMIT
) -> DataFrame:
    """List the latest new messages across all conversations."""
    return operators.unread(*_read_live_log_and_contacts(spark, data_dir), limit)


def render_unread(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    limit: int = DEFAULT_FEED_LIMIT,
) -> DataFrame:
    """Write the latest new messages as a single Markdown report."""
    report = checkpoint(reports.render_unread(unread(spark, data_dir, limit)))
    report.write.text(
        f"{resolve_output_folder(spark, output, 'render_unread')}/unread_report"
    )
    return report


def sender_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all new messages and group consecutive messages from the same sender into runs."""
    return operators.compute_sender_runs(*_read_live_log_and_contacts(spark, data_dir))


def unified_inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the inbox with conversations grouped by canonical phone number."""
    return operators.build_unified_inbox(
        *read_inputs(spark, data_dir, "messages", "contacts")
    )


def read_horizons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp of the latest outgoing message in each conversation."""
    return operators.compute_read_horizons(
        read_messages(spark, data_dir, archived=False)
    )


def message_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each message as read, seen (implied by a reply), new or unreviewed."""
    return operators.classify_message_states(read_messages(spark, data_dir))


def inbox_as_of(
    spark: SparkSession, data_dir: str, timestamps: Sequence[datetime]
) -> DataFrame:
    """Build a point-in-time snapshot of the inbox for each timestamp."""
    return history.inbox_as_of(read_messages(spark, data_dir), timestamps)


def daily_backlog(
    spark: SparkSession, data_dir: str, first_day: date, last_day: date
) -> DataFrame:
    """Count unread and new messages at the end of each day."""
    return history.compute_daily_backlog(
        read_messages(spark, data_dir), first_day, last_day
    )


def _ranked_inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    return operators.sort_by_latest_activity(
        operators.inbox(*_read_live_log_and_contacts(spark, data_dir))
    )


def _read_live_log_and_contacts(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_inputs(spark, data_dir, "messages", "contacts", archived=False)
