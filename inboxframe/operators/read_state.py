"""Mark conversations as read.

A request identifies its conversation by the phone number as entered, except that the country
prefix is stripped from short codes. It sets ``read_at`` on unread rows in both directions. Rows
that are already read keep their timestamp.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from inboxframe.distributed.joins import lookup
from inboxframe.distributed.timelines import with_next_event
from inboxframe.functions.messages import READ_STATUS, is_unread
from inboxframe.functions.phones import short_code_key
from inboxframe.functions.times import timestamp_literal, fill_null_with_min_time


def is_target_of(phone: str) -> Column:
    """Check whether a row belongs to the conversation targeted by a request for ``phone``."""
    return col("phone_number") == short_code_key(lit(phone))


def get_read_targets(read_requests: DataFrame) -> DataFrame:
    """Return ``phone_number`` and ``requested_at`` for each request with a non-null ``phone``."""
    target = short_code_key(col("phone")).alias("phone_number")
    return read_requests.filter(col("phone").isNotNull()).select(target, "requested_at")


def get_earliest_requests(targets: DataFrame) -> DataFrame:
    """Return the earliest request per conversation from the output of ``get_read_targets``."""
    return targets.groupBy("phone_number").agg(
        F.min("requested_at").alias("requested_at")
    )


def set_read_at(messages: DataFrame, read_at: Column) -> DataFrame:
    """Mark unread rows as read wherever the ``read_at`` expression is not null."""
    should_mark_read = is_unread() & read_at.isNotNull()
    return messages.withColumns(
        {
            "read_at": coalesce("read_at", read_at),
            "status": when(should_mark_read, READ_STATUS).otherwise(col("status")),
        }
    )


def mark_read(messages: DataFrame, phone: str, now: datetime) -> DataFrame:
    """Return all messages, with one conversation marked as read at ``now``."""
    return set_read_at(messages, when(is_target_of(phone), timestamp_literal(now)))


def mark_conversations_read(messages: DataFrame, targets: DataFrame) -> DataFrame:
    """Return only the targeted conversations' messages, marked read at their earliest request."""
    return _set_read_at_from_request(_with_earliest_request(messages, targets, "inner"))


def apply_earliest_read_at(messages: DataFrame, targets: DataFrame) -> DataFrame:
    """Return all messages, with targeted ones marked read no later than their earliest request."""
    joined = _with_earliest_request(messages, targets, "left")
    is_read_after_request = col("read_at") > col("_requested_at")
    retained_read_at = when(is_read_after_request, None).otherwise(col("read_at"))
    return _set_read_at_from_request(joined.withColumn("read_at", retained_read_at))


def mark_read_many(messages: DataFrame, read_requests: DataFrame) -> DataFrame:
    """Return all messages, with requested conversations marked read. Joins only unread rows."""
    targets = get_read_targets(read_requests)
    unread = _with_earliest_request(messages.filter(is_unread()), targets, "left")
    return messages.filter(~is_unread()).unionByName(_set_read_at_from_request(unread))


def mark_read_by_event_time(messages: DataFrame, targets: DataFrame) -> DataFrame:
    """Return all messages, marking each unread one as read by the first request at or after it.

    Messages received after the last request stay unread. A message with a null timestamp is
    treated as preceding every request for its conversation.
    """
    unread = messages.filter(is_unread()).withColumn(
        "_at", fill_null_with_min_time(col("received_at"))
    )
    requests = targets.withColumn("_at", col("requested_at"))
    joined = with_next_event(
        unread, requests, ["phone_number"], ["_at"], _requested_at=col("requested_at")
    )
    return messages.filter(~is_unread()).unionByName(
        _set_read_at_from_request(joined.drop("_at"))
    )


def _with_earliest_request(
    messages: DataFrame, targets: DataFrame, how: str
) -> DataFrame:
    earliest = get_earliest_requests(targets).withColumnRenamed(
        "requested_at", "_requested_at"
    )
    return lookup(messages, earliest, ["phone_number"], how)


def _set_read_at_from_request(messages: DataFrame) -> DataFrame:
    return set_read_at(messages, col("_requested_at")).drop("_requested_at")
