"""Message log maintenance: archival and read horizon reconciliation."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, isnull, least, when

from inboxframe.distributed.checkpoints import materialize
from inboxframe.distributed.joins import lookup, materialize_for_join
from inboxframe.distributed.ranking import get_last_rows
from inboxframe.functions.messages import (
    has_phone,
    has_timestamp,
    is_outgoing,
    is_unread,
    is_unread_incoming,
)
from inboxframe.functions.times import timestamp_literal
from inboxframe.operators.inbox import compute_read_horizons


def archival_bounds(
    messages: DataFrame, cutoff: datetime, thread_length: int
) -> DataFrame:
    """Compute retention cutoffs for conversations with at least ``thread_length`` timestamped rows.

    Only phone numbers and timestamps are shuffled.
    """
    if thread_length < 1:
        raise ValueError("At least one row of every conversation has to stay")
    timestamps = messages.filter(has_phone() & has_timestamp()).select(
        "phone_number", "received_at"
    )
    bounds = (
        get_last_rows(timestamps, ["phone_number"], ["received_at"], thread_length)
        .filter(col("recency") == thread_length)
        .select(
            "phone_number",
            least("received_at", timestamp_literal(cutoff)).alias("_shown_from"),
        )
        .join(
            compute_read_horizons(messages).toDF("phone_number", "_horizon"),
            "phone_number",
            "left",
        )
    )
    return materialize(bounds, "archival-bounds")


def with_archivable_flag(messages: DataFrame, bounds: DataFrame) -> DataFrame:
    """Add ``is_archivable`` to flag rows that can be archived without changing any listing.

    A row is archivable if it is read, precedes its conversation's ``archival_bounds`` and is not
    the latest reply. ``messages`` may be a subset of the log.
    """
    retention_start = least("_shown_from", when(is_outgoing(), col("_horizon")))
    is_archivable = (~is_unread() & (col("received_at") < retention_start)).eqNullSafe(
        True
    )
    joined = lookup(messages, bounds, ["phone_number"])
    return joined.select(*messages.columns, is_archivable.alias("is_archivable"))


def compute_horizon_shifts(messages: DataFrame, replies: DataFrame) -> DataFrame:
    """Compare each affected number's horizon and new message count without and with ``replies``."""
    reply_stats = replies.groupBy("phone_number").agg(
        F.count("*").alias("added_count"), F.max("received_at").alias("latest")
    )
    shifts = reply_stats.join(
        compute_read_horizons(messages), "phone_number", "left"
    ).select(
        "phone_number",
        "added_count",
        col("last_sent_at").alias("horizon_before"),
        greatest("last_sent_at", "latest").alias("horizon_after"),
    )
    shifts = materialize_for_join(shifts)
    new_counts = {
        f"new_{suffix}": count_if(isnull(horizon) | (col("received_at") > col(horizon)))
        for suffix, horizon in (
            ("before", "horizon_before"),
            ("after", "horizon_after"),
        )
    }
    counts = (
        lookup(messages.filter(is_unread_incoming()), shifts, ["phone_number"], "inner")
        .groupBy("phone_number")
        .agg(*(count.alias(name) for name, count in new_counts.items()))
    )
    return shifts.join(counts, "phone_number", "left").fillna(0, list(new_counts))
