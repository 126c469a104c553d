"""Jobs that fetch, render, export and search conversations."""

from pyspark.sql import DataFrame, SparkSession

from inboxframe.distributed.checkpoints import checkpoint
from inboxframe.operators import reports
from inboxframe.operators import threads as operators
from inboxframe.operators.calls import calls_to, validate_calls
from inboxframe.operators.threads import DEFAULT_THREAD_LIMIT, THREAD_COLUMNS
from inboxframe.sources.inputs import read_inputs
from inboxframe.sources.message_log import read_messages
from inboxframe.sources.tables import resolve_output_folder, write_table, write_tables


def thread(
    spark: SparkSession, data_dir: str, phone: str, limit: int = DEFAULT_THREAD_LIMIT
) -> DataFrame:
    """Return the latest messages in one conversation, oldest first."""
    return operators.thread(read_messages(spark, data_dir), phone, limit)


def threads(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Process all thread requests in one batch, writing rejected requests to a separate table."""
    messages, requests = read_inputs(spark, data_dir, "messages", "thread_requests")
    thread_messages, _ = write_tables(
        resolve_output_folder(spark, output, "threads"),
        threads=operators.threads(messages, requests),
        rejected_thread_requests=operators.find_rejected_requests(requests),
    )
    return thread_messages


def render_threads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one Markdown transcript per requested conversation."""
    inputs = read_inputs(spark, data_dir, "messages", "contacts", "thread_requests")
    output_dir = resolve_output_folder(spark, output, "render_threads")
    return write_table(reports.render_threads(*inputs), output_dir, "thread_reports")


def latest_per_conversation(
    spark: SparkSession, data_dir: str, limit: int = DEFAULT_THREAD_LIMIT
) -> DataFrame:
    """Return the latest messages in each conversation, ranked newest first."""
    latest = operators.latest_per_conversation(read_messages(spark, data_dir), limit)
    return latest.select("phone_number", "recency", "message_id", *THREAD_COLUMNS)


def export_transcripts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export each conversation's full history as sorted transcript lines.

    Each conversation is written to one file, except that very long ones span multiple numbered
    ``volume`` partitions.
    """
    lines = reports.render_transcript_lines(read_messages(spark, data_dir))
    sorted_lines = lines.sortWithinPartitions("volume", "phone_number", "line_no")
    output_dir = resolve_output_folder(spark, output, "export_transcripts")
    return write_table(
        sorted_lines, output_dir, "transcripts", partition_by="volume"
    ).drop("volume")


def threads_at_call_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the messages returned by each historical ``get_thread`` call."""
    tool_calls, messages = read_inputs(spark, data_dir, "tool_calls", "messages")
    calls = checkpoint(calls_to(validate_calls(tool_calls), "get_thread"))
    return operators.threads_at_call_time(calls, messages)


def search_messages(spark: SparkSession, data_dir: str, term: str) -> DataFrame:
    """Find messages containing ``term``, each with the previous and next message in its thread."""
    return operators.search_messages(read_messages(spark, data_dir), term)
