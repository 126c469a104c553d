"""Per-conversation streaming state, and readers for the inbox, feed and threads derived from it.

The last-reply and read-until timestamps never decrease, so older state can be pruned and results
do not depend on arrival order. Timestamps in the state are epoch microseconds.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    flatten,
    inline,
    isnull,
    lit,
    posexplode,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from inboxframe.distributed.joins import join_null_safe, join_salted
from inboxframe.distributed.ranking import get_last_rows
from inboxframe.functions.messages import (
    has_phone,
    has_timestamp,
    is_incoming,
    is_outgoing,
    is_unread,
    is_unread_incoming,
)
from inboxframe.functions.times import (
    MIN_TIME_SENTINEL,
    epoch_micros,
    from_epoch_micros,
)
from inboxframe.operators.contacts import with_all_contact_names, with_sender
from inboxframe.operators.inbox import (
    FEED_COLUMNS,
    INBOX_COLUMNS,
    filter_active_conversations,
    limit_feed,
)
from inboxframe.streaming.live_table import EXPIRED_UNTIL, LiveTable
from inboxframe.streaming.state import (
    OVERFLOW,
    VERSION,
    AggregateField,
    Summary,
    aggregate_by_key,
    sorted_list_field,
    max_field,
    latest,
    total,
)

CONVERSATION_KEY = ["phone_number"]


def conversation_changes(
    messages: DataFrame,
    read_targets: DataFrame | None = None,
    feed_limit: int | None = None,
) -> DataFrame:
    """Return a change stream of conversation counts, plus feed candidates if ``feed_limit`` is set.

    A late reply can answer any number of messages, so the state stores the timestamp of every new
    message. With a ``read_targets`` stream it stores that of every unread message, for the same
    reason. Replies and read requests remove a conversation's oldest messages first, so the feed
    never needs more than its latest ``feed_limit`` messages.
    """
    if read_targets is None:
        null_timestamp = lit(None).cast("timestamp_ntz")
        events = messages.filter(is_unread() | is_outgoing()).withColumn(
            "requested_at", null_timestamp
        )
    else:
        events = messages.unionByName(read_targets, allowMissingColumns=True)
    time = col("time")
    fields = {
        "last_sent_at": max_field(when(is_outgoing() & has_phone(), time)),
        "read_until": max_field(epoch_micros(col("requested_at"))),
        "last_activity": max_field(when(is_unread(), time)),
        "has_incoming": max_field(when(is_incoming(), True)),
        "answered": total(lit(None)),
        "waiting": sorted_list_field(
            when(is_unread_incoming(), coalesce(time, lit(MIN_TIME_SENTINEL)))
        ),
    } | _feed_fields(feed_limit)
    events_with_time = events.withColumn("time", epoch_micros(col("received_at")))
    changes = aggregate_by_key(
        events_with_time,
        CONVERSATION_KEY,
        fields,
        partial(_prune_state, expects_reads=read_targets is not None),
    )
    unread_count, new_count = _count_unread_and_new(col("waiting"))
    last_activity = when(
        _is_after(col("last_activity"), "read_until"), col("last_activity")
    )
    return changes.select(
        *CONVERSATION_KEY,
        VERSION,
        OVERFLOW,
        col("read_until").alias(EXPIRED_UNTIL),
        "last_sent_at",
        "read_until",
        "has_incoming",
        from_epoch_micros(last_activity).alias("last_activity"),
        (unread_count + zeroifnull("answered")).alias("unread_count"),
        new_count.alias("truly_new_count"),
        *([] if feed_limit is None else _feed_columns()),
    )


def thread_changes(messages: DataFrame, limit: int) -> DataFrame:
    """Return one row per updated conversation, containing its latest ``limit`` messages."""
    received_at, read_at = (
        epoch_micros(col(name)).alias(name) for name in ("received_at", "read_at")
    )
    message_struct = struct(received_at, "message_id", "direction", "message", read_at)
    return aggregate_by_key(
        messages.filter(has_phone()),
        CONVERSATION_KEY,
        {"thread": latest(message_struct, limit)},
    )


def read_counts(table: LiveTable) -> DataFrame:
    """Return the current counts per conversation from a table of ``conversation_changes``."""
    counts = table.current()
    overflow = table.overflow()
    if overflow is None:
        return counts
    cutoffs = counts.select(*CONVERSATION_KEY, "last_sent_at", "read_until")
    unread_count, new_count = _count_unread_and_new(col(OVERFLOW))
    overflow_counts = (
        join_salted(overflow, cutoffs, CONVERSATION_KEY, "inner")
        .groupBy(CONVERSATION_KEY)
        .agg(
            F.sum(unread_count).alias("more_unread"), F.sum(new_count).alias("more_new")
        )
    )
    totals = {
        "unread_count": col("unread_count") + zeroifnull("more_unread"),
        "truly_new_count": col("truly_new_count") + zeroifnull("more_new"),
    }
    return join_null_safe(
        counts, overflow_counts, CONVERSATION_KEY, "left"
    ).withColumns(totals)


def read_inbox(table: LiveTable, contacts: DataFrame) -> DataFrame:
    """Return the current inbox. Names are joined on read so micro-batches never scan contacts."""
    active_conversations = filter_active_conversations(read_counts(table))
    return with_all_contact_names(active_conversations, contacts).select(*INBOX_COLUMNS)


def read_feed(table: LiveTable, contacts: DataFrame) -> DataFrame:
    """Return the current feed, reading text only for conversations with the latest new messages."""
    limit = table.parameters["limit"]
    latest_times = table.current().select("newest_at").dropna()
    cutoff = (
        get_last_rows(latest_times, [], ["newest_at"], limit)
        .agg(F.min("newest_at"))
        .scalar()
    )
    new_messages = (
        table.current_where(col("newest_at") >= cutoff)
        .select(*CONVERSATION_KEY, inline("new_messages"))
        .withColumn("received_at", from_epoch_micros(col("time")))
    )
    # Each conversation has only a few rows here, so there is no need to sample for skew.
    feed = with_sender(new_messages, contacts, like=new_messages.limit(0))
    return limit_feed(feed, limit).select("position", *FEED_COLUMNS)


def read_threads(table: LiveTable) -> DataFrame:
    """Return the current threads, one row per message, with ``position`` 1 for the oldest."""
    exploded = table.current().select(*CONVERSATION_KEY, posexplode("thread"))
    return exploded.select(
        *CONVERSATION_KEY,
        (col("pos") + 1).cast("long").alias("position"),
        "col.direction",
        "col.message",
        *(
            from_epoch_micros(col("col")[name]).alias(name)
            for name in ("received_at", "read_at")
        ),
    )


def _feed_fields(limit: int | None) -> dict[str, AggregateField]:
    """Return the aggregate fields that hold feed candidates.

    Messages without a timestamp are stored separately: they rank highest, but any reply drops them.
    """
    if limit is None:
        return {}
    feed_entry = struct("time", "message_id", "message")
    return {
        "dated": latest(
            when(is_unread_incoming() & has_timestamp(), feed_entry), limit
        ),
        "undated": latest(
            when(is_unread_incoming() & ~has_timestamp(), feed_entry), limit
        ),
    }


def _feed_columns() -> list[Column]:
    latest_time = try_element_at("dated", lit(-1))["time"]
    return [
        when(isnull("undated"), latest_time)
        .otherwise(-MIN_TIME_SENTINEL)
        .alias("newest_at"),
        flatten(array_compact(array("dated", "undated"))).alias("new_messages"),
    ]


def _is_after(time: Column, cutoff_column: str) -> Column:
    return isnull(cutoff_column) | (time > col(cutoff_column))


def _count_unread_and_new(times: Column) -> tuple[Column, Column]:
    """Return the unread count and the new count for an array of message timestamps."""
    unread_times = F.filter(times, lambda time: _is_after(time, "read_until"))
    new_times = F.filter(unread_times, lambda time: _is_after(time, "last_sent_at"))
    return tuple(
        zeroifnull(array_size(values)).cast("long")
        for values in (unread_times, new_times)
    )


def _prune_state(summary: Summary, expects_reads: bool) -> None:
    last_sent_at = summary["last_sent_at"]
    read_until = summary["read_until"]
    if read_until is not None:
        summary["waiting"] = [time for time in summary["waiting"] if time > read_until]
    if last_sent_at is not None and not expects_reads:
        new_times = [time for time in summary["waiting"] if time > last_sent_at]
        summary["answered"] = (
            (summary["answered"] or 0) + len(summary["waiting"]) - len(new_times)
        )
        summary["waiting"] = new_times
    cutoffs = [cutoff for cutoff in (last_sent_at, read_until) if cutoff is not None]
    if cutoffs and "dated" in summary:
        summary["dated"] = [
            row for row in summary["dated"] if row["time"] > max(cutoffs)
        ]
        summary["undated"] = []
