"""Conversation analytics: summaries, sessions, reply times and opt-outs."""

from datetime import datetime, timedelta
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    isnull,
    lag,
    lit,
    max_by,
    when,
)

from inboxframe.distributed.checkpoints import checkpoint, materialize
from inboxframe.distributed.joins import lookup, materialize_for_join
from inboxframe.distributed.ordered import build_ordered_groups, reverse_running_min
from inboxframe.distributed.ranking import exact_quantiles
from inboxframe.distributed.slicing import sort_key
from inboxframe.functions.display import display_body, preview
from inboxframe.functions.messages import (
    INCOMING,
    OUTGOING,
    direction_counts,
    has_phone,
    has_timestamp,
    is_incoming,
    is_outgoing,
    is_after_last_reply,
    is_unread_incoming,
)
from inboxframe.functions.phones import canonical_number
from inboxframe.functions.times import epoch_seconds, seconds_between, timestamp_literal
from inboxframe.operators.contacts import with_contact_name

SESSION_GAP = timedelta(minutes=30)
REPLY_TIMEOUT = timedelta(hours=24)
OPT_OUT_GRACE = timedelta(hours=24)
# Matches a message that consists solely of an unsubscribe keyword.
OPT_OUT_PATTERN = r"(?i)\A *(stop|stopall|unsubscribe|cancel|end|quit) *\z"
# Matches a message that consists solely of a resubscribe keyword.
OPT_IN_PATTERN = r"(?i)\A *(start|unstop) *\z"
WAIT_QUANTILES = {
    "median_seconds": Fraction(1, 2),
    "p90_seconds": Fraction(9, 10),
    "max_seconds": Fraction(1),
}


def filter_valid_messages(messages: DataFrame) -> DataFrame:
    """Return the rows that have a phone number, a timestamp and a valid direction."""
    return messages.filter(
        has_phone() & has_timestamp() & col("direction").isin(INCOMING, OUTGOING)
    )


def summarize_conversations(messages: DataFrame, contacts: DataFrame) -> DataFrame:
    """Return each conversation's contact name, counts, time range and latest message preview."""
    recency_key = when(
        has_timestamp(), sort_key(["received_at", "message_id", "message"])
    )
    last_preview = preview(display_body(max_by("message", recency_key)))
    summary = (
        messages.filter(has_phone())
        .groupBy("phone_number")
        .agg(
            count("*").alias("message_count"),
            *direction_counts(),
            count_if(is_unread_incoming()).alias("unread_count"),
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
            when(F.max("received_at").isNotNull(), last_preview).alias("last_preview"),
        )
    )
    return _with_contact_name_after_number(summary, contacts)


def compute_reply_times(messages: DataFrame) -> DataFrame:
    """Return each valid incoming message with the first reply at or after it and the wait time."""
    received_at = col("received_at")
    timeline = filter_valid_messages(messages).select(
        "message_id", "phone_number", "received_at", is_outgoing().alias("is_reply")
    )
    return (
        build_ordered_groups(timeline, ["phone_number"], ["received_at", "is_reply"])
        .add(replied_at=reverse_running_min(when(col("is_reply"), received_at)))
        .rows.filter(~col("is_reply"))
        .drop("is_reply")
        .withColumn("wait_seconds", seconds_between(received_at, col("replied_at")))
    )


def compute_reply_time_by_contact(
    messages: DataFrame, contacts: DataFrame
) -> DataFrame:
    """Compute exact wait time quantiles per contact, counting only the longest wait per reply."""
    wait_times = checkpoint(
        compute_reply_times(messages)
        .dropna(subset="replied_at")
        .groupBy("phone_number", "replied_at")
        .agg(F.max("wait_seconds").alias("seconds"))
        .drop("replied_at")
    )
    quantiles = exact_quantiles(wait_times, ["phone_number"], "seconds", WAIT_QUANTILES)
    return _with_contact_name_after_number(
        quantiles.withColumnRenamed("value_count", "waits"), contacts
    )


def sessionize_conversations(
    messages: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Split conversations into sessions on inactivity longer than ``gap``, noting who opened each.

    Messages are pre-aggregated into time buckets of length ``gap``, which cannot contain a session
    boundary. The window then processes one row per bucket, regardless of message volume.
    """
    bucket_seconds = int(gap.total_seconds())
    if bucket_seconds < 1:
        raise ValueError(
            f"The gap between sessions must be at least a second, not {gap}"
        )
    bucket = floor(epoch_seconds(col("received_at")) / bucket_seconds)
    buckets = (
        filter_valid_messages(messages)
        .groupBy("phone_number", bucket.alias("slot"))
        .agg(
            F.min("received_at").alias("started_at"),
            F.max("received_at").alias("ended_at"),
            F.min(when(is_incoming(), col("received_at"))).alias("first_incoming_at"),
            *direction_counts(),
        )
    )
    window = Window.partitionBy("phone_number").orderBy("slot")
    is_new_session = col("started_at") > lag("ended_at").over(window) + lit(gap)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    starts_with_incoming = F.min("first_incoming_at") == F.min("started_at")
    return (
        buckets.withColumn("after_gap", is_new_session)
        .withColumn("session", count_if("after_gap").over(cumulative_window))
        .groupBy("phone_number", "session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("incoming_count").alias("incoming_count"),
            F.sum("outgoing_count").alias("outgoing_count"),
            when(starts_with_incoming, INCOMING).otherwise(OUTGOING).alias("opened_by"),
        )
        .drop("session")
    )


def find_waiting_conversations(
    messages: DataFrame,
    contacts: DataFrame,
    now: datetime,
    timeout: timedelta = REPLY_TIMEOUT,
) -> DataFrame:
    """Find conversations in which either side has waited longer than ``timeout`` for a reply."""
    received_at = col("received_at")
    valid_messages = filter_valid_messages(messages).filter(
        received_at <= timestamp_literal(now)
    )
    last_activity = valid_messages.groupBy("phone_number").agg(
        F.max(when(is_outgoing(), received_at)).alias("last_sent_at"),
        F.max(when(is_incoming(), received_at)).alias("last_heard_at"),
    )
    no_later_incoming = col("last_heard_at").isNull() | (
        received_at >= col("last_heard_at")
    )
    waiting = (
        lookup(
            valid_messages,
            materialize_for_join(last_activity),
            ["phone_number"],
            "inner",
        )
        .filter(when(is_incoming(), is_after_last_reply()).otherwise(no_later_incoming))
        .groupBy(
            "phone_number", when(is_incoming(), "us").otherwise("them").alias("owed_by")
        )
        .agg(
            F.min(received_at).alias("waiting_since"),
            count("*").alias("unanswered_count"),
        )
        .filter(col("waiting_since") < timestamp_literal(now - timeout))
    )
    return _with_contact_name_after_number(waiting, contacts)


def find_ignored_opt_outs(
    messages: DataFrame, grace_period: timedelta = OPT_OUT_GRACE
) -> DataFrame:
    """Find senders that sent messages more than ``grace_period`` after an outgoing opt-out.

    Uses the earliest opt-out that was not revoked by a later opt-in. Numbers are compared in
    canonical form, since replies to a short code often carry a prefix.
    """
    received_at = col("received_at")
    is_opt_out, is_opt_in = (
        col("message").rlike(pattern) for pattern in (OPT_OUT_PATTERN, OPT_IN_PATTERN)
    )
    valid_messages = filter_valid_messages(messages).withColumn(
        "canonical_number", canonical_number(col("phone_number"))
    )
    keywords = valid_messages.filter(is_outgoing() & (is_opt_out | is_opt_in))
    keywords = materialize(
        keywords.select("canonical_number", "message", received_at), "keywords"
    )
    last_opt_in = F.max(received_at).alias("opted_in_at")
    opt_ins = keywords.filter(is_opt_in).groupBy("canonical_number").agg(last_opt_in)
    opt_outs = (
        lookup(keywords.filter(is_opt_out), opt_ins, ["canonical_number"])
        .filter(isnull("opted_in_at") | (received_at > col("opted_in_at")))
        .groupBy("canonical_number")
        .agg(F.min(received_at).alias("opted_out_at"))
    )
    return (
        lookup(
            valid_messages.filter(is_incoming()),
            materialize_for_join(opt_outs),
            ["canonical_number"],
            "inner",
        )
        .filter(received_at > col("opted_out_at") + lit(grace_period))
        .groupBy("canonical_number", "opted_out_at")
        .agg(
            count("*").alias("messages_since"),
            F.max(received_at).alias("last_incoming_at"),
        )
    )


def _with_contact_name_after_number(
    conversations: DataFrame, contacts: DataFrame
) -> DataFrame:
    phone_col, *other_cols = conversations.columns
    return with_contact_name(conversations, contacts).select(
        phone_col, "contact_name", *other_cols
    )
