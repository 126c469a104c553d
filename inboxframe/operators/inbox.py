"""Build the inbox and the feed of new messages.

Both depend on the read horizon: the timestamp of a conversation's latest reply. Incoming messages
up to the horizon count as seen. An unread incoming message is *new* only if it is after the horizon.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count_if, desc_nulls_first, when

from inboxframe.distributed.checkpoints import materialize
from inboxframe.distributed.joins import fits_broadcast, lookup, materialize_for_join
from inboxframe.distributed.ordered import (
    descending,
    previous_value,
    running_count,
    sort_with_position,
)
from inboxframe.distributed.ranking import validate_limit, get_last_rows
from inboxframe.functions.messages import (
    FEED_ORDER,
    has_phone,
    has_timestamp,
    is_incoming,
    is_new,
    is_outgoing,
    is_after_last_reply,
    is_unread,
    is_unread_incoming,
)
from inboxframe.functions.phones import canonical_number
from inboxframe.functions.times import timestamp_literal
from inboxframe.operators.contacts import (
    with_contact_name,
    with_all_contact_names,
    with_sender,
)

DEFAULT_FEED_LIMIT = 30
COUNT_COLUMNS = ("last_activity", "unread_count", "truly_new_count")
INBOX_COLUMNS = ("phone_number", "contact_name", *COUNT_COLUMNS)
FEED_COLUMNS = ("sender", "phone_number", "message", "received_at")


def compute_read_horizons(messages: DataFrame) -> DataFrame:
    """Return the latest reply timestamp as ``last_sent_at`` for each phone number with replies."""
    replies = messages.filter(is_outgoing())
    return replies.groupBy("phone_number").agg(
        F.max("received_at").alias("last_sent_at")
    )


def with_horizon(messages: DataFrame, horizons: DataFrame) -> DataFrame:
    """Add ``last_sent_at`` to each message. It is null for messages without a phone number."""
    return lookup(messages, horizons, ["phone_number"])


def inbox_aggregates() -> list[Column]:
    """Return the ``COUNT_COLUMNS`` aggregates for unread rows joined to their read horizon."""
    return [
        F.max("received_at").alias("last_activity"),
        count_if(is_incoming()).alias("unread_count"),
        count_if(is_incoming() & is_after_last_reply()).alias("truly_new_count"),
    ]


def conversation_counts(
    messages: DataFrame, horizons: DataFrame | None = None
) -> DataFrame:
    """Compute ``COUNT_COLUMNS`` for each phone number with unread rows in any direction.

    Null phone numbers form one group. Pass ``horizons`` if ``messages`` is a subset of the log,
    since replies that are already read also affect the horizons.
    """
    horizons = (
        materialize_for_join(compute_read_horizons(messages))
        if horizons is None
        else horizons
    )
    unread = with_horizon(messages.filter(is_unread()), horizons)
    return unread.groupBy("phone_number").agg(*inbox_aggregates())


def filter_active_conversations(counts: DataFrame) -> DataFrame:
    """Keep conversations with unread incoming messages, even if all have been replied to."""
    return counts.filter(col("unread_count") > 0)


def inbox(
    messages: DataFrame, contacts: DataFrame, horizons: DataFrame | None = None
) -> DataFrame:
    """Return ``INBOX_COLUMNS`` per active conversation and matching contact row, unsorted."""
    active = filter_active_conversations(conversation_counts(messages, horizons))
    return with_all_contact_names(active, contacts).select(*INBOX_COLUMNS)


def sort_by_latest_activity(entries: DataFrame) -> DataFrame:
    """Sort inbox entries by ``last_activity`` descending, nulls first, and prepend ``position``."""
    order = [
        desc_nulls_first("last_activity"),
        asc("phone_number"),
        asc("contact_name"),
    ]
    return sort_with_position(entries, order).rows.select("position", *entries.columns)


def build_unified_inbox(messages: DataFrame, contacts: DataFrame) -> DataFrame:
    """Build the inbox keyed by ``canonical_number``, so replies match across number formats."""

    def normalize_phone_numbers(df: DataFrame) -> DataFrame:
        canonical = canonical_number(col("phone_number"))
        return df.filter(has_phone()).withColumn("phone_number", canonical)

    active = filter_active_conversations(
        conversation_counts(normalize_phone_numbers(messages))
    )
    entries = with_contact_name(active, normalize_phone_numbers(contacts)).select(
        *INBOX_COLUMNS
    )
    return entries.withColumnRenamed("phone_number", "canonical_number")


def classify_message_states(messages: DataFrame) -> DataFrame:
    """Return each message with its read horizon and state.

    The state is ``read``, ``new``, ``seen`` (implied by a reply), or ``unreviewed`` (unread and
    not incoming).
    """
    state = (
        when(~is_unread(), "read")
        .when(is_new(), "new")
        .when(is_incoming(), "seen")
        .otherwise("unreviewed")
        .alias("state")
    )
    return with_horizon(
        messages, materialize_for_join(compute_read_horizons(messages))
    ).select(
        "message_id", "direction", "phone_number", "received_at", "last_sent_at", state
    )


def new_messages(
    messages: DataFrame, contacts: DataFrame, horizons: DataFrame | None = None
) -> DataFrame:
    """Return all new messages with their ``sender``, once per matching contact row, unsorted."""
    horizons = (
        materialize_for_join(compute_read_horizons(messages))
        if horizons is None
        else horizons
    )
    unread_incoming = messages.filter(is_unread_incoming())
    new_incoming = with_horizon(unread_incoming, horizons).filter(is_new())
    return with_sender(new_incoming, contacts, like=unread_incoming).select(*FEED_ORDER)


def limit_feed(feed: DataFrame, limit: int) -> DataFrame:
    """Return the latest ``limit`` rows of ``new_messages``, with ``position`` 1 as the newest."""
    latest = get_last_rows(feed, [], FEED_ORDER, limit)
    return latest.select(col("recency").alias("position"), *FEED_ORDER)


def unread(
    messages: DataFrame, contacts: DataFrame, limit: int = DEFAULT_FEED_LIMIT
) -> DataFrame:
    """Return the latest new messages across all conversations. Null timestamps sort as latest."""
    limit = validate_limit(limit)
    horizons = compute_read_horizons(messages)
    if not fits_broadcast(horizons):
        messages, horizons = _find_feed_candidates(messages, limit)
    feed = new_messages(messages, contacts, horizons)
    return limit_feed(feed, limit).select("position", *FEED_COLUMNS)


def compute_sender_runs(messages: DataFrame, contacts: DataFrame) -> DataFrame:
    """Return the full feed with ``position`` and a ``run_id`` that increments on sender changes."""
    feed = sort_with_position(new_messages(messages, contacts), descending(FEED_ORDER))
    is_run_start = (col("position") == 1) | ~col("sender").eqNullSafe(
        col("previous_sender")
    )
    return (
        feed.add(previous_sender=previous_value(col("sender")))
        .add(run_id=running_count(is_run_start))
        .rows.select("position", "run_id", *FEED_COLUMNS)
    )


def _find_feed_candidates(
    messages: DataFrame, limit: int
) -> tuple[DataFrame, DataFrame]:
    """Return candidates for a limited feed and the read horizons, without shuffling message text.

    A single aggregation finds the latest new message per conversation. If ``limit`` of those are
    at or after a cutoff, no message with an earlier timestamp can be in the feed.
    """
    received_at = col("received_at")
    conversations = messages.filter(is_outgoing() | is_unread_incoming()).groupBy(
        "phone_number"
    )
    latest = conversations.agg(
        F.max(when(is_outgoing(), received_at)).alias("last_sent_at"),
        F.max(when(is_incoming(), received_at)).alias("received_at"),
    )
    latest = materialize(latest, "latest-per-conversation")
    top_n = get_last_rows(
        latest.filter(has_timestamp() & is_after_last_reply()),
        [],
        ["received_at"],
        limit,
    )
    cutoff_row = top_n.filter(col("recency") == limit).first()
    if cutoff_row is not None:
        messages = messages.filter(
            ~has_timestamp()
            | (received_at >= timestamp_literal(cutoff_row.received_at))
        )
    return messages, latest.drop("received_at").dropna()
