"""Predicates and sort orders over rows of the message log."""

from pyspark.sql import Column
from pyspark.sql.functions import col, count_if, lit

# Values stored in the log's direction, status, source and message_id columns.
INCOMING = "incoming"
OUTGOING = "outgoing"
READ_STATUS = "read"
PHONE_SOURCE = "phone"
UNKNOWN_ID = "unknown"

# Composite key the gateway uses to identify a message.
MESSAGE_KEY = ["message_id", "phone_number"]
# Sort by timestamp, with enough tie-breakers that only indistinguishable rows tie.
THREAD_ORDER = ("received_at", "message_id", "direction", "message", "read_at")
FEED_ORDER = ("received_at", "message_id", "sender", "phone_number", "message")


def is_incoming() -> Column:
    """Check whether the message is incoming."""
    return col("direction") == INCOMING


def is_outgoing() -> Column:
    """Check whether the message is outgoing."""
    return col("direction") == OUTGOING


def is_unread() -> Column:
    """Check whether the message was never marked read. Ignores the ``status`` column."""
    return col("read_at").isNull()


def is_unread_incoming() -> Column:
    """Check whether the message counts towards its conversation's unread total."""
    return is_incoming() & is_unread()


def is_after_last_reply() -> Column:
    """Check whether the message is later than ``last_sent_at``, or no timestamped reply exists."""
    last_sent_at = col("last_sent_at")
    return last_sent_at.isNull() | (col("received_at") > last_sent_at)


def is_new() -> Column:
    """Check whether the message is incoming, unread, and not followed by a reply."""
    return is_unread_incoming() & is_after_last_reply()


def has_phone() -> Column:
    """Check whether the row has a phone number and so belongs to a conversation."""
    return col("phone_number").isNotNull()


def has_timestamp() -> Column:
    """Check whether the message has a ``received_at`` timestamp."""
    return col("received_at").isNotNull()


def has_gateway_id() -> Column:
    """Check whether ``message_id`` is a gateway ID rather than a placeholder. Never null."""
    message_id = col("message_id")
    return message_id.isNotNull() & ~message_id.isin(UNKNOWN_ID, "")


def direction_counts() -> list[Column]:
    """Return the ``incoming_count`` and ``outgoing_count`` aggregate expressions."""
    return [
        count_if(is_incoming()).alias("incoming_count"),
        count_if(is_outgoing()).alias("outgoing_count"),
    ]


def new_log_row(direction: str, phone: str, time: str) -> list[Column]:
    """Return the projection for an unread message log row.

    Reads ``message_id``, ``message`` and the columns named by ``phone`` and ``time``.
    """
    return [
        col("message_id"),
        lit(direction).alias("direction"),
        col(phone).alias("phone_number"),
        col("message"),
        col(time).alias("received_at"),
        lit(None).cast("timestamp_ntz").alias("read_at"),
        lit(None).cast("string").alias("status"),
        lit(PHONE_SOURCE).alias("source"),
    ]
