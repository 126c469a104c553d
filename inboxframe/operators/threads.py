"""Build conversation threads in chronological order. Null timestamps sort as latest."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, least, lit, when

from inboxframe.distributed.checkpoints import materialize
from inboxframe.distributed.joins import (
    fits_broadcast,
    join_range,
    materialize_for_join,
    prefilter_by_keys,
)
from inboxframe.distributed.ordered import (
    next_value,
    build_ordered_groups,
    previous_value,
    running_count,
)
from inboxframe.distributed.ranking import get_last_rows
from inboxframe.distributed.slicing import SLICE
from inboxframe.distributed.timelines import number_with_probes
from inboxframe.functions.messages import THREAD_ORDER, has_phone, has_timestamp

DEFAULT_THREAD_LIMIT = 50
THREAD_COLUMNS = ("direction", "message", "received_at", "read_at")

_CONTENT_ORDER = tuple(name for name in THREAD_ORDER if name != "read_at")


def filter_conversation(messages: DataFrame, phone: str) -> DataFrame:
    """Return rows that match ``phone`` exactly, without normalizing the number format."""
    return messages.filter(col("phone_number") == phone)


def thread(
    messages: DataFrame, phone: str, limit: int = DEFAULT_THREAD_LIMIT
) -> DataFrame:
    """Return one conversation's latest messages, with ``position`` 1 as the oldest returned."""
    latest = get_last_rows(
        filter_conversation(messages, phone).select(*THREAD_ORDER),
        [],
        THREAD_ORDER,
        limit,
    )
    return latest.select("position", *THREAD_COLUMNS).orderBy("position")


def latest_per_conversation(
    messages: DataFrame, limit: int = DEFAULT_THREAD_LIMIT
) -> DataFrame:
    """Return the latest messages per conversation, with their ``recency`` and ``position``."""
    return get_last_rows(
        _select_thread_rows(messages), ["phone_number"], THREAD_ORDER, limit
    )


def find_rejected_requests(thread_requests: DataFrame) -> DataFrame:
    """Return invalid thread requests with a rejection ``reason``."""
    return thread_requests.withColumn("reason", _rejection_reason()).dropna(
        subset="reason"
    )


def get_requested_limits(thread_requests: DataFrame) -> DataFrame:
    """Return the largest ``max_messages`` per ``phone_number`` across valid requests."""
    limit = coalesce("max_messages", lit(DEFAULT_THREAD_LIMIT))
    return (
        thread_requests.filter(_rejection_reason().isNull())
        .groupBy(col("phone").alias("phone_number"))
        .agg(F.max(limit).alias("max_messages"))
    )


def threads(messages: DataFrame, thread_requests: DataFrame) -> DataFrame:
    """Return the thread for each requested conversation, applying its requested limit.

    Small request sets are broadcast, which filters out other conversations at the scan. Otherwise,
    threads with limits up to the default are trimmed within each task, and only those with larger
    limits are sliced.
    """
    rows = _select_thread_rows(messages)
    limits = materialize_for_join(get_requested_limits(thread_requests))
    if fits_broadcast(limits):
        return _limit_large_threads(rows, limits)
    has_large_limit = col("max_messages") > DEFAULT_THREAD_LIMIT
    large_threads = materialize(
        _prefilter_by_conversation(rows, limits.filter(has_large_limit)), "long-threads"
    )
    return _limit_small_threads(rows, limits.filter(~has_large_limit)).unionByName(
        _limit_large_threads(large_threads, limits.filter(has_large_limit))
    )


def number_history_lines(messages: DataFrame) -> DataFrame:
    """Assign each message a ``line_no`` within its conversation, starting from the oldest.

    A conversation has a single ``volume`` unless it is long enough to be split into consecutive
    volumes. Rows with the same conversation and volume are colocated in one partition.
    """
    groups = build_ordered_groups(
        _select_thread_rows(messages), ["phone_number"], THREAD_ORDER
    )
    return groups.add(line_no=running_count()).sliced.withColumnRenamed(SLICE, "volume")


def threads_at_call_time(calls: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the point-in-time thread for each call, with ``position`` 1 as the oldest message.

    ``calls`` has ``call_id``, ``called_at``, ``phone`` and ``max_messages``. Calls and messages
    are merged into one timeline per conversation to assign message row numbers and count the
    messages preceding each call. A range join on row number then fetches each call's messages.
    Messages with null timestamps are excluded.
    """
    requests = calls.select(
        "call_id",
        "max_messages",
        col("phone").alias("phone_number"),
        col("called_at").alias("received_at"),
    )
    timestamped = _select_thread_rows(messages.filter(has_timestamp()), _CONTENT_ORDER)
    history, requests = number_with_probes(
        timestamped,
        requests,
        ["phone_number"],
        order=_CONTENT_ORDER[:1],
        ties=_CONTENT_ORDER[1:],
    )
    range_end = col("seen")
    range_start = range_end - least("seen", "max_messages") + 1
    request_ranges = requests.drop("received_at")
    joined = join_range(
        request_ranges, history, ["phone_number"], "number", range_start, range_end
    )
    position = (col("number") - range_start + 1).alias("position")
    return joined.select("call_id", position, "direction", "message", "received_at")


def search_messages(messages: DataFrame, term: str) -> DataFrame:
    """Return messages containing ``term``, with the previous and next message in each thread.

    Matching ignores ASCII case. The timestamps of each hit and its neighbours are found first,
    so only message text at those timestamps is shuffled.
    """
    is_hit = col("message").rlike("(?i)" + re.escape(term))
    columns = ["message_id", "direction", "phone_number", "message", "received_at"]
    hits = materialize(messages.filter(is_hit).select(*columns), "hits")
    rows = _select_thread_rows(messages, _CONTENT_ORDER)
    rows = materialize(
        prefilter_by_keys(rows, _find_adjacent_timestamps(hits, rows)), "surroundings"
    )
    context_columns = {
        "previous_message": previous_value(col("message")),
        "next_message": next_value(col("message")),
    }
    groups = build_ordered_groups(rows, ["phone_number"], _CONTENT_ORDER).add(
        **context_columns
    )
    hits_with_context = groups.rows.filter(is_hit).select(*columns, *context_columns)
    return hits_with_context.unionByName(
        hits.filter(~has_phone()), allowMissingColumns=True
    )


def _limit_large_threads(rows: DataFrame, limits: DataFrame) -> DataFrame:
    return (
        build_ordered_groups(rows, ["phone_number"], THREAD_ORDER)
        .last(col("max_messages"), only=limits)
        .select("phone_number", "position", *THREAD_COLUMNS)
    )


def _limit_small_threads(rows: DataFrame, limits: DataFrame) -> DataFrame:
    """Apply limits up to the default. That bound is a literal, so Spark applies it in each task."""
    recency = col("recency")
    limit = col("max_messages")
    position = least("position", limit - recency + 1).alias("position")
    return (
        latest_per_conversation(_prefilter_by_conversation(rows, limits))
        .join(limits, "phone_number")
        .filter(recency <= limit)
        .select("phone_number", position, *THREAD_COLUMNS)
    )


def _find_adjacent_timestamps(hits: DataFrame, rows: DataFrame) -> DataFrame:
    """Return the phone number and timestamp of each hit, plus its thread's adjacent timestamps."""
    keys = ["phone_number", "received_at"]
    received_at = col("received_at")
    flagged = hits.select(*keys, lit(True).alias("is_hit")).unionByName(
        _prefilter_by_conversation(rows, hits).select(keys), allowMissingColumns=True
    )
    timestamps = materialize(
        flagged.groupBy(keys).agg(F.max("is_hit").alias("is_hit")), "moments"
    )
    adjacent_timestamps = (
        build_ordered_groups(timestamps, ["phone_number"], ["received_at"])
        .add(before=previous_value(received_at), after=next_value(received_at))
        .rows.filter("is_hit")
        .select(
            "phone_number",
            explode(array("before", received_at, "after")).alias("received_at"),
        )
    )
    return materialize(adjacent_timestamps, "moments-around-hits")


def _prefilter_by_conversation(rows: DataFrame, conversations: DataFrame) -> DataFrame:
    return prefilter_by_keys(rows, conversations.select("phone_number").distinct())


def _select_thread_rows(
    messages: DataFrame, order_columns: Sequence[str] = THREAD_ORDER
) -> DataFrame:
    return messages.filter(has_phone()).select("phone_number", *order_columns)


def _rejection_reason() -> Column:
    return when(col("phone").isNull(), "no_phone").when(
        col("max_messages") < 0, "negative_limit"
    )
