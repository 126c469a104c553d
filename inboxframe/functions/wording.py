"""Text templates for reports and replies, and the expressions that render them.

A report consists of newline-joined fragments. Each fragment is one entry plus any heading above it.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    lit,
    sort_array,
    struct,
    when,
)

from inboxframe.functions.display import (
    direction_arrow,
    display_body,
    format_long_time,
    preview,
    format_short_time,
    unread_marker,
)

# Clients depend on these exact strings. Each {} is a placeholder for one value.
INBOX_TITLE = "# Active Conversations"
INBOX_LINE = "- **{}**: {} new | last: {}"
INBOX_EMPTY = "No unread conversations."
THREAD_TITLE = "# Thread with {}"
THREAD_LINE = "{} [{}]{} {}"
THREAD_LEGEND = "* = unread"
THREAD_EMPTY = "No messages with {}"
FEED_TITLE = "# Unread Messages"
FEED_SENDER = "**{}**"
FEED_LINE = "  [{}] {}"
FEED_EMPTY = "No unread messages."
MARKED_READ = "Marked conversation with {} as read."
SENT = 'Sent to {}: "{}"\nMessage ID: {}'
BLOCKED = "BLOCKED: user_approved must be true. Show the user the exact message and recipient, get explicit approval ('send it', 'yes', 'approved'), then call again with user_approved=true."
ERROR = "Error: {}"


def fill_template(template: str, *values: Column | str) -> Column:
    """Fill a template's placeholders from columns or column names. Nulls render as ``null``."""
    first, *rest = template.split("{}")
    parts = [lit(first)]
    for value, literal in zip(values, rest, strict=True):
        column = col(value) if isinstance(value, str) else value
        parts += [coalesce(column.cast("string"), lit("null")), lit(literal)]
    return concat(*parts)


def join_paragraphs(*paragraphs: Column) -> Column:
    """Concatenate the non-null paragraphs, separated by blank lines."""
    return concat_ws("\n\n", *paragraphs)


def join_lines(order_column: str, line: Column) -> Column:
    """Aggregate lines into one string, in order. Use only on groups of bounded size."""
    numbered = collect_list(struct(col(order_column), line.alias("line")))
    return array_join(sort_array(numbered)["line"], "\n")


def inbox_line() -> Column:
    """Render one inbox entry."""
    return fill_template(
        INBOX_LINE,
        "contact_name",
        "truly_new_count",
        format_long_time(col("last_activity")),
    )


def thread_line(formatted_time: Column) -> Column:
    """Render one message in a thread."""
    arrow = direction_arrow(col("direction"))
    marker = unread_marker(col("read_at"))
    return fill_template(
        THREAD_LINE, arrow, formatted_time, marker, display_body(col("message"))
    )


def feed_entry(previous_sender: Column, formatted_time: Column | None = None) -> Column:
    """Render one new message, preceded by a heading if the sender has changed."""
    formatted_time = (
        format_short_time(col("received_at"))
        if formatted_time is None
        else formatted_time
    )
    sender_changed = ~col("sender").eqNullSafe(previous_sender)
    return concat_ws(
        "\n",
        when(sender_changed & (previous_sender != ""), ""),
        when(sender_changed, fill_template(FEED_SENDER, "sender")),
        fill_template(FEED_LINE, formatted_time, display_body(col("message"))),
    )


def sent_confirmation() -> Column:
    """Render the confirmation for a successful send."""
    return fill_template(SENT, "contact_name", preview(col("message")), "message_id")
