"""Render Markdown reports and reply texts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array, col, concat, count, lag, lit, posexplode, when

from inboxframe.functions import wording
from inboxframe.functions.display import format_long_time, format_short_time
from inboxframe.functions.sends import is_complete
from inboxframe.functions.wording import fill_template, join_lines, join_paragraphs
from inboxframe.operators.contacts import with_contact_name, with_requested_name
from inboxframe.operators.sends import send_outcomes
from inboxframe.operators.threads import (
    number_history_lines,
    get_requested_limits,
    threads,
)


def render_inbox(entries: DataFrame) -> DataFrame:
    """Render the inbox report as ``line_no`` and ``line``. Entries must have a ``position``.

    The inbox size is unbounded, so the report is returned as one row per line, in entry order.
    """
    if entries.isEmpty():
        placeholder_columns = col("id").alias("line_no"), lit(
            wording.INBOX_EMPTY
        ).alias("line")
        return entries.sparkSession.range(1, 2, numPartitions=1).select(
            *placeholder_columns
        )
    heading = [wording.INBOX_TITLE, ""]
    is_first = col("position") == 1
    entry_line = array(wording.inbox_line())
    lines = when(is_first, concat(lit(heading), entry_line)).otherwise(entry_line)
    first_line_no = when(is_first, 1).otherwise(col("position") + len(heading))
    return entries.select("position", posexplode(lines).alias("offset", "line")).select(
        (first_line_no + col("offset")).alias("line_no"), "line"
    )


def render_unread(feed: DataFrame) -> DataFrame:
    """Render a limited feed as one ``report``, with a new heading whenever the sender changes."""
    previous_sender = lag("sender").over(Window.orderBy("position"))
    entries = feed.select(
        "position", wording.feed_entry(previous_sender).alias("piece")
    )
    report = join_paragraphs(
        lit(wording.FEED_TITLE), join_lines("position", col("piece"))
    )
    report = when(count("*") > 0, report).otherwise(wording.FEED_EMPTY)
    return entries.agg(report.alias("report"))


def render_thread_texts(thread_rows: DataFrame) -> DataFrame:
    """Concatenate the lines of each limited thread into one ``text`` per ``phone_number``."""
    line = wording.thread_line(format_short_time(col("received_at")))
    return thread_rows.groupBy("phone_number").agg(
        join_lines("position", line).alias("text")
    )


def render_threads(
    messages: DataFrame, contacts: DataFrame, thread_requests: DataFrame
) -> DataFrame:
    """Render one ``report`` per ``phone`` with a valid request, even if it has no messages."""
    phones = get_requested_limits(thread_requests).select("phone_number")
    texts = render_thread_texts(threads(messages, thread_requests))
    transcript = join_paragraphs(
        fill_template(wording.THREAD_TITLE, "contact_name"),
        col("text"),
        lit(wording.THREAD_LEGEND),
    )
    report = when(col("text").isNotNull(), transcript).otherwise(
        fill_template(wording.THREAD_EMPTY, "contact_name")
    )
    return (
        with_contact_name(phones, contacts)
        .join(texts, "phone_number", "left")
        .select(col("phone_number").alias("phone"), report.alias("report"))
    )


def render_transcript_lines(messages: DataFrame) -> DataFrame:
    """Render each conversation's full history as ``line_no`` and ``line``, split by ``volume``."""
    line = wording.thread_line(format_long_time(col("received_at"))).alias("line")
    return number_history_lines(messages).select(
        "phone_number", "line_no", line, "volume"
    )


def render_mark_read(read_requests: DataFrame, contacts: DataFrame) -> DataFrame:
    """Render a confirmation per request, looking up the contact by the phone number as entered."""
    requests = read_requests.select("phone", "requested_at").dropna(subset="phone")
    return with_requested_name(requests, contacts).select(
        "phone",
        "requested_at",
        fill_template(wording.MARKED_READ, "contact_name").alias("reply"),
    )


def render_send_outcomes(
    send_requests: DataFrame, receipts: DataFrame, contacts: DataFrame
) -> DataFrame:
    """Render the ``reply`` to each valid send request. It is null for pending requests."""
    outcome = col("outcome")
    reply = (
        when(outcome == "blocked", wording.BLOCKED)
        .when(outcome == "failed", fill_template(wording.ERROR, "error"))
        .when(outcome == "sent", wording.sent_confirmation())
    )
    outcomes = send_outcomes(send_requests.filter(is_complete()), receipts)
    outcomes_with_names = with_requested_name(outcomes, contacts, like=send_requests)
    return outcomes_with_names.select("request_id", reply.alias("reply"))
