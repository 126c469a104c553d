"""Streaming state for detecting messages that were not answered within 24 hours.

The reply window is exactly one day, so only the first and last reply of each day are needed. State
is keyed by conversation and multi-week period, which bounds the number of replies per key.
"""

from bisect import bisect_left, bisect_right
from datetime import timedelta
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    col,
    count,
    exists,
    explode,
    floor,
    isnull,
    lit,
    struct,
    unix_date,
    when,
)

from inboxframe.distributed.joins import lookup
from inboxframe.functions.messages import (
    has_phone,
    has_timestamp,
    is_incoming,
    is_outgoing,
    is_unread,
)
from inboxframe.functions.times import epoch_micros, from_epoch_micros
from inboxframe.streaming.live_table import LiveTable
from inboxframe.streaming.state import (
    OVERFLOW,
    Summary,
    aggregate_by_key,
    sorted_list_field,
    max_field,
    latest,
)

PERIOD_KEY = ["phone_number", "period"]
DAYS_PER_PERIOD = 64

_MICROS_PER_DAY = 86_400_000_000


def overdue_changes(messages: DataFrame) -> DataFrame:
    """Return a change stream of unanswered message timestamps per conversation and period.

    The all-null key tracks the maximum event time across all conversations.
    """
    epoch_day = unix_date(col("received_at").cast("date"))
    current_period, previous_day_period = (
        floor((epoch_day - offset) / DAYS_PER_PERIOD) for offset in (0, 1)
    )
    periods = (
        when(is_outgoing(), array_distinct(array(current_period, previous_day_period)))
        .when(_is_unread_when_due(), array(current_period))
        .otherwise(array())
    )
    time = col("time")
    is_global_key = isnull("period")
    messages_by_period = (
        messages.filter(has_phone() & has_timestamp())
        .withColumn("time", epoch_micros(col("received_at")))
        .withColumn("period", explode(array_append(periods, lit(None).cast("long"))))
        .withColumn("phone_number", when(~is_global_key, col("phone_number")))
    )
    reply = when(~is_global_key & is_outgoing(), struct(time))
    fields = {
        "clock": max_field(when(is_global_key, time)),
        "replies": latest(reply, 2 * (DAYS_PER_PERIOD + 1)),
        "unanswered": sorted_list_field(
            when(~is_global_key & _is_unread_when_due(), time)
        ),
    }
    return aggregate_by_key(messages_by_period, PERIOD_KEY, fields, _prune_state)


def read_overdue(table: LiveTable) -> DataFrame:
    """Return the current count of overdue messages per phone number and timestamp."""
    periods = table.current()
    overflow = table.overflow()
    unanswered = periods.select("phone_number", explode("unanswered").alias("time"))
    if overflow is not None:
        overflow_with_replies = lookup(
            overflow, periods.select(*PERIOD_KEY, "replies"), PERIOD_KEY
        )
        unanswered_time = explode(F.filter(OVERFLOW, _is_unanswered)).alias("time")
        unanswered = unanswered.unionByName(
            overflow_with_replies.select("phone_number", unanswered_time)
        )
    max_event_time = periods.filter(isnull("period")).agg(F.max("clock")).scalar()
    return (
        unanswered.filter(col("time") + _MICROS_PER_DAY < max_event_time)
        .groupBy("phone_number", from_epoch_micros(col("time")).alias("received_at"))
        .agg(count("*").alias("overdue_count"))
        .select(
            "phone_number", "received_at", _due_at().alias("due_at"), "overdue_count"
        )
    )


def _due_at() -> Column:
    return col("received_at") + lit(timedelta(days=1))


def _is_unread_when_due() -> Column:
    return is_incoming() & (is_unread() | (col("read_at") > _due_at()))


def _is_unanswered(time: Column) -> Column:
    is_answered = exists(
        "replies", lambda reply: reply["time"].between(time, time + _MICROS_PER_DAY)
    )
    return ~is_answered.eqNullSafe(True)


def _prune_state(summary: Summary) -> None:
    reply_times = sorted(reply["time"] for reply in summary["replies"])
    times_by_day = (
        list(group)
        for _, group in groupby(reply_times, key=lambda time: time // _MICROS_PER_DAY)
    )
    summary["replies"] = [
        {"time": time}
        for day_times in times_by_day
        for time in {day_times[0], day_times[-1]}
    ]
    summary["unanswered"] = [
        time
        for time in summary["unanswered"]
        if bisect_left(reply_times, time)
        == bisect_right(reply_times, time + _MICROS_PER_DAY)
    ]
