"""Point-in-time inbox state, reconstructed from received and read timestamps."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    date_add,
    date_diff,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    when,
)

from inboxframe.distributed.joins import lookup, materialize_for_join
from inboxframe.functions.messages import (
    has_phone,
    is_incoming,
    is_outgoing,
    is_after_last_reply,
    is_unread,
)
from inboxframe.functions.times import date_literal, day_of, timestamp_literal
from inboxframe.operators.inbox import filter_active_conversations, inbox_aggregates


def inbox_as_of(messages: DataFrame, timestamps: Sequence[datetime]) -> DataFrame:
    """Return each active conversation's counts as of each timestamp, ignoring undated messages.

    A conversation's last reply times for all timestamps are packed into one row, so a message is
    joined once and only then exploded into the timestamps at which it was unread.
    """
    if not timestamps:
        raise ValueError("At least one moment is needed")
    received_at = col("received_at")
    cutoffs = [timestamp_literal(timestamp) for timestamp in dict.fromkeys(timestamps)]

    def was_unread(as_of: Column) -> Column:
        return (received_at <= as_of) & (is_unread() | (col("read_at") > as_of))

    def get_last_reply(as_of: Column) -> Column:
        last_sent_at = F.max(when(received_at <= as_of, received_at))
        return struct(as_of.alias("as_of"), last_sent_at.alias("last_sent_at"))

    replies = messages.filter(is_outgoing()).groupBy("phone_number")
    last_replies = materialize_for_join(
        replies.agg(array(*map(get_last_reply, cutoffs)).alias("_horizons"))
    )
    no_reply = lit(None).cast("timestamp_ntz").alias("last_sent_at")
    default_last_replies = array(
        *(struct(as_of.alias("as_of"), no_reply) for as_of in cutoffs)
    )
    counts = (
        lookup(
            messages.filter(reduce(or_, map(was_unread, cutoffs))),
            last_replies,
            ["phone_number"],
        )
        .select("*", inline(coalesce("_horizons", default_last_replies)))
        .filter(was_unread(col("as_of")))
        .groupBy("as_of", "phone_number")
        .agg(*inbox_aggregates())
    )
    return filter_active_conversations(counts)


def compute_daily_backlog(
    messages: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Count unread messages, new messages and unread conversations at the end of each day.

    A message is counted over an interval of days, so it becomes one increment and one decrement
    rather than a row per day. Days are offsets from ``first_day``, and intervals are end-exclusive.
    """
    num_days = (last_day - first_day).days + 1
    if num_days < 1:
        raise ValueError(f"The last day {last_day} is before the first day {first_day}")
    measures = ("unread_count", "truly_new_count", "conversations")

    def build_deltas(
        measure: str, start: Column, end: Column, count: Column
    ) -> list[Column]:
        count = when(start < end, count).otherwise(0)
        return [
            struct(
                lit(measure).alias("measure"), day.alias("day"), delta.alias("change")
            )
            for day, delta in ((start, count), (end, -count))
        ]

    start, end = col("day"), col("read_day")
    deltas = array(
        *build_deltas("unread_count", start, end, col("unread")),
        *build_deltas(
            "truly_new_count", start, least(end, "next_reply_day"), col("unanswered")
        ),
        *build_deltas(
            "conversations", greatest(start, "counted_until"), end, lit(1).cast("long")
        ),
    )
    daily_deltas = (
        _unread_spans(messages, first_day, num_days)
        .select(inline(deltas))
        .filter(col("day") < num_days)
        .groupBy("measure", "day")
        .agg(F.sum("change").alias("change"))
    )
    totals = (
        daily_deltas.withColumn("day", explode(sequence("day", lit(num_days - 1))))
        .unionByName(
            messages.sparkSession.range(num_days).toDF("day"), allowMissingColumns=True
        )
        .groupBy("day")
        .agg(
            *(
                F.sum(when(col("measure") == m, col("change"))).alias(m)
                for m in measures
            )
        )
    )
    day = date_add(date_literal(first_day), col("day").cast("int"))
    return totals.withColumn("day", day).fillna(0)


def _unread_spans(messages: DataFrame, first_day: date, num_days: int) -> DataFrame:
    """Aggregate messages left unread overnight by conversation, arrival ``day`` and ``read_day``.

    ``unread`` counts them, and ``unanswered`` counts those with no reply on the day of arrival.
    ``next_reply_day`` is the next day with a reply. ``counted_until`` is the latest end of the
    conversation's earlier intervals. Rows per conversation are bounded by the date range, not by
    message volume.
    """

    def to_day_offset(timestamp_col: str) -> Column:
        return date_diff(day_of(col(timestamp_col)), date_literal(first_day))

    end = datetime.combine(first_day + timedelta(num_days), datetime.min.time())
    dated_messages = messages.filter(
        has_phone() & (col("received_at") < timestamp_literal(end))
    ).withColumns(
        {
            "day": greatest(to_day_offset("received_at"), lit(0)),
            "read_day": least(to_day_offset("read_at"), lit(num_days)),
        }
    )
    key_cols = ["phone_number", "day"]
    last_sent_at = F.max("received_at").alias("last_sent_at")
    replies = dated_messages.filter(is_outgoing()).groupBy(key_cols).agg(last_sent_at)
    intervals = (
        lookup(
            dated_messages.filter(is_incoming() & (col("day") < col("read_day"))),
            replies,
            key_cols,
        )
        .groupBy(*key_cols, "read_day")
        .agg(
            F.count("*").alias("unread"),
            count_if(is_after_last_reply()).alias("unanswered"),
        )
    )
    window = Window.partitionBy("phone_number")
    later_days_window = window.orderBy(desc("day")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    preceding_window = window.orderBy("day", "read_day").rowsBetween(
        Window.unboundedPreceding, -1
    )
    reply_day = when(col("last_sent_at").isNotNull(), col("day"))
    return (
        intervals.unionByName(replies, allowMissingColumns=True)
        .withColumn("next_reply_day", F.min(reply_day).over(later_days_window))
        .dropna(subset="read_day")
        .withColumn("counted_until", F.max("read_day").over(preceding_window))
    )
