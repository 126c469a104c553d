"""Jobs that summarize conversations and measure reply times."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from inboxframe.functions.times import utc_now
from inboxframe.operators import conversations as operators
from inboxframe.sources.inputs import read_inputs
from inboxframe.sources.message_log import read_messages


def conversation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all conversations with name, counts, time span and a preview of the latest message."""
    return operators.summarize_conversations(
        *read_inputs(spark, data_dir, "messages", "contacts")
    )


def reply_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time to first reply for each incoming message."""
    return operators.compute_reply_times(read_messages(spark, data_dir))


def reply_time_by_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median, 90th-percentile and maximum reply time per contact."""
    return operators.compute_reply_time_by_contact(
        *read_inputs(spark, data_dir, "messages", "contacts")
    )


def conversation_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize conversations, splitting at inactivity gaps of more than 30 minutes."""
    return operators.sessionize_conversations(read_messages(spark, data_dir))


def waiting_conversations(
    spark: SparkSession, data_dir: str, now: datetime | None = None
) -> DataFrame:
    """List conversations in which either side has waited more than 24 hours for a reply."""
    messages, contacts = read_inputs(spark, data_dir, "messages", "contacts")
    return operators.find_waiting_conversations(messages, contacts, now or utc_now())


def ignored_opt_outs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List senders that kept sending messages more than 24 hours after an opt-out."""
    return operators.find_ignored_opt_outs(read_messages(spark, data_dir))
