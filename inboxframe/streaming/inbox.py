"""Streaming jobs that incrementally maintain the inbox, the feed and the latest threads."""

from pyspark.sql import DataFrame, SparkSession

from inboxframe.distributed.ranking import validate_limit
from inboxframe.functions.messages import has_phone
from inboxframe.operators.inbox import COUNT_COLUMNS, DEFAULT_FEED_LIMIT
from inboxframe.operators.read_state import get_read_targets
from inboxframe.operators.threads import DEFAULT_THREAD_LIMIT
from inboxframe.sources.tables import read_table
from inboxframe.streaming.conversations import (
    CONVERSATION_KEY,
    conversation_changes,
    read_counts,
    read_feed,
    read_inbox,
    read_threads,
    thread_changes,
)
from inboxframe.streaming.live_table import publish
from inboxframe.streaming.runner import StreamOptions, open_job_tables


def stream_inbox(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain the inbox table. Each micro-batch reads and writes only the affected conversations."""
    contacts = read_table(spark, data_dir, "contacts")
    tables = open_job_tables(spark, output, "stream_inbox")
    changes = conversation_changes(pace.read(spark, data_dir, "messages"))
    return read_inbox(publish(tables, changes, CONVERSATION_KEY, pace), contacts)


def stream_inbox_with_reads(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain counts from messages and mark-read requests. Fully read conversations report zeros.

    A request applies to all messages up to its timestamp, including late-arriving ones.
    """
    tables = open_job_tables(spark, output, "stream_inbox_with_reads")
    messages = pace.read(spark, data_dir, "messages").filter(has_phone())
    read_targets = get_read_targets(pace.read(spark, data_dir, "read_requests"))
    table = publish(
        tables, conversation_changes(messages, read_targets), CONVERSATION_KEY, pace
    )
    return (
        read_counts(table)
        .filter("has_incoming")
        .select(*CONVERSATION_KEY, *COUNT_COLUMNS)
    )


def stream_unread(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: StreamOptions = StreamOptions(),
    limit: int = DEFAULT_FEED_LIMIT,
) -> DataFrame:
    """Maintain the unread feed. When a reply removes entries, older candidates take their place."""
    limit = validate_limit(limit)
    contacts = read_table(spark, data_dir, "contacts")
    tables = open_job_tables(spark, output, "stream_unread", limit=limit)
    changes = conversation_changes(
        pace.read(spark, data_dir, "messages"), feed_limit=limit
    )
    return read_feed(publish(tables, changes, CONVERSATION_KEY, pace), contacts)


def stream_threads(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: StreamOptions = StreamOptions(),
    limit: int = DEFAULT_THREAD_LIMIT,
) -> DataFrame:
    """Maintain a serving table of the latest messages in each conversation."""
    limit = validate_limit(limit)
    tables = open_job_tables(spark, output, "stream_threads", limit=limit)
    changes = thread_changes(pace.read(spark, data_dir, "messages"), limit)
    return read_threads(publish(tables, changes, CONVERSATION_KEY, pace))
