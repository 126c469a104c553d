"""Example invocations of each parameterized job, for a log covering winter 2023 to 2024.

The reference queries for those jobs use the same values. The jobs themselves do not default to
them. No example modifies an existing stored log: those that write to a log create their own.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from inboxframe.plans import (
    conversations,
    erasure,
    inbox,
    predictions,
    steps,
    threads,
    updates,
)

THREAD_PHONE = "+15550000004"
MARK_READ_PHONE = "+110010"
SEARCH_TERM = "invoice"
ERASED_NAME = "Plumber"
ERASED_PHONE = "+110010"

NOW = datetime(2024, 4, 1)
FIRST_DAY = date(2023, 10, 1)
LAST_DAY = date(2024, 3, 31)
MONTH_STARTS = (
    datetime(2023, 11, 1),
    datetime(2023, 12, 1),
    datetime(2024, 1, 1),
    datetime(2024, 2, 1),
    datetime(2024, 3, 1),
    datetime(2024, 4, 1),
)
SCORING_START = datetime(2024, 3, 1)
SCORING_END = datetime(2024, 3, 31)
FORECAST_CUT = datetime(2024, 3, 25)
ARCHIVE_CUT = datetime(2024, 1, 1)


def thread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the thread for ``THREAD_PHONE``."""
    return threads.thread(spark, data_dir, THREAD_PHONE)


def filter_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all messages to or from ``THREAD_PHONE``."""
    return steps.filter_phone(spark, data_dir, THREAD_PHONE)


def search_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages that contain ``SEARCH_TERM``."""
    return threads.search_messages(spark, data_dir, SEARCH_TERM)


def mark_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a log and mark the conversation with ``MARK_READ_PHONE`` as read at ``NOW``."""
    return updates.mark_read(spark, data_dir, phone=MARK_READ_PHONE, now=NOW)


def archive_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a log and archive eligible messages older than ``ARCHIVE_CUT``."""
    return updates.archive_log(spark, data_dir, cut=ARCHIVE_CUT)


def erase_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy all tables without ``ERASED_NAME`` and ``ERASED_PHONE``, and report row counts."""
    return erasure.erase_contact(
        spark, data_dir, names=[ERASED_NAME], phones=[ERASED_PHONE]
    )


def stamp_now(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log with all messages marked as read at ``NOW``."""
    return steps.stamp_now(spark, data_dir, NOW)


def waiting_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List conversations awaiting a reply as of ``NOW``."""
    return conversations.waiting_conversations(spark, data_dir, NOW)


def inbox_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the inbox as of each timestamp in ``MONTH_STARTS``."""
    return inbox.inbox_as_of(spark, data_dir, MONTH_STARTS)


def daily_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily backlog from ``FIRST_DAY`` to ``LAST_DAY``."""
    return inbox.daily_backlog(spark, data_dir, FIRST_DAY, LAST_DAY)


def reply_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score reply likelihood for messages from ``SCORING_START`` to ``SCORING_END``."""
    return predictions.reply_likelihood(spark, data_dir, SCORING_START, SCORING_END)


def traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast traffic for the week starting at ``FORECAST_CUT``."""
    return predictions.traffic_forecast(spark, data_dir, FORECAST_CUT)
