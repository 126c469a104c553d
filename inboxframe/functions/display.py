"""Display formatting for names, message bodies and timestamps."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, length, lit, substring, when

from inboxframe.functions.messages import OUTGOING

# Placeholders and markers used in reports.
NO_CONTENT = "(no content)"
NO_TIME = "?"
OUTGOING_ARROW = "→"
INCOMING_ARROW = "←"
UNREAD_MARK = " *"
ELLIPSIS = "..."
PREVIEW_LENGTH = 50


def display_name(name: Column, phone: Column) -> Column:
    """Return the contact name, even if empty, or the phone number if the name is null."""
    return coalesce(name, phone)


def display_body(message: Column) -> Column:
    """Return the message body, or a placeholder if it is null or empty."""
    return when(message != "", message).otherwise(NO_CONTENT)


def preview(message: Column) -> Column:
    """Truncate a message to ``PREVIEW_LENGTH`` code points, adding an ellipsis if it was longer."""
    truncated = concat(substring(message, 1, PREVIEW_LENGTH), lit(ELLIPSIS))
    return when(length(message) > PREVIEW_LENGTH, truncated).otherwise(message)


def format_long_time(timestamp: Column) -> Column:
    """Format the stored timestamp as ``yyyy-MM-dd HH:mm``, with a placeholder for null."""
    return coalesce(substring(timestamp.cast("string"), 1, 16), lit(NO_TIME))


def format_short_time(timestamp: Column) -> Column:
    """Format the stored timestamp as ``MM-dd HH:mm``, with a placeholder for null."""
    return coalesce(substring(timestamp.cast("string"), 6, 11), lit(NO_TIME))


def direction_arrow(direction: Column) -> Column:
    """Return the outgoing arrow for outgoing messages and the incoming arrow otherwise."""
    return when(direction == OUTGOING, OUTGOING_ARROW).otherwise(INCOMING_ARROW)


def unread_marker(read_at: Column) -> Column:
    """Return the unread marker, or an empty string if the message has been read."""
    return when(read_at.isNull(), UNREAD_MARK).otherwise("")
