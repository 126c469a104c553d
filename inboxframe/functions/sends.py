"""Predicates and serialization for send requests and gateway receipts."""

from pyspark.sql import Column
from pyspark.sql.functions import array, col, struct, when

from inboxframe.functions.strict_json import to_compact_json


def is_complete() -> Column:
    """Check whether the request has a recipient and a message. Empty strings count as present."""
    return col("phone").isNotNull() & col("message").isNotNull()


def is_approved() -> Column:
    """Check whether the user approved the request, treating null as false. Never null."""
    return col("user_approved").eqNullSafe(True)


def is_sendable() -> Column:
    """Check whether the request can be sent to the gateway."""
    return is_complete() & is_approved()


def rejection_reason() -> Column:
    """Return the rejection reason, ``invalid`` or ``blocked``, or null for a sendable request."""
    return when(~is_complete(), "invalid").when(~is_approved(), "blocked")


def is_accepted() -> Column:
    """Check whether the gateway returned a 2xx status."""
    return col("http_status").between(200, 299)


def is_server_error() -> Column:
    """Check whether the gateway returned a server error status."""
    return col("http_status") >= 500


def gateway_payload(phone: Column, message: Column) -> Column:
    """Build the gateway's JSON request body for sending one message to one recipient."""
    return to_compact_json(
        struct(message.alias("message"), array(phone).alias("phoneNumbers"))
    )
