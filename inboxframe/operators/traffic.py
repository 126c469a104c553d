"""Exact message volumes over time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_compact,
    bit_get,
    bit_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    date_add,
    desc,
    expr,
    inline,
    lag,
    lit,
    row_number,
    sequence,
    struct,
    transform,
    trunc,
    when,
    zeroifnull,
)

from inboxframe.distributed.ranking import validate_limit
from inboxframe.functions.display import NO_TIME
from inboxframe.functions.messages import (
    direction_counts,
    has_phone,
    has_timestamp,
    is_incoming,
    is_outgoing,
    is_unread_incoming,
)
from inboxframe.functions.segments import is_wide, segment_count
from inboxframe.functions.times import day_of, month_label
from inboxframe.operators.contacts import with_contact_name

DEFAULT_TOP_CONTACTS = 10

_COUNT_COLUMNS = (
    "message_count",
    "incoming_count",
    "outgoing_count",
    "unread_count",
    "conversations",
)


def traffic_rollup(messages: DataFrame) -> DataFrame:
    """Compute message counts and exact distinct conversation counts by day, month and overall."""
    messages_with_day = messages.withColumn("day", day_of(col("received_at")))
    default_total_row = messages.sparkSession.range(1).select(
        inline(array(_total_period()))
    )
    return (
        _count_messages_by_period(messages_with_day)
        .unionByName(
            _count_conversations_by_period(messages_with_day), allowMissingColumns=True
        )
        .unionByName(default_total_row, allowMissingColumns=True)
        .groupBy("grain", "period")
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in _COUNT_COLUMNS))
    )


def top_contacts_by_month(
    messages: DataFrame, contacts: DataFrame, limit: int = DEFAULT_TOP_CONTACTS
) -> DataFrame:
    """Return each month's busiest conversations, with traffic share and previous month's count."""
    month = trunc(day_of(col("received_at")), "month").alias("month_start")
    eligible = messages.filter(has_phone() & has_timestamp())
    monthly = eligible.groupBy(month, "phone_number").agg(
        count("*").alias("message_count")
    )
    totals = monthly.groupBy("month_start").agg(
        F.sum("message_count").alias("month_total")
    )
    phone_window = Window.partitionBy("phone_number").orderBy("month_start")
    is_consecutive_month = lag("month_start").over(phone_window) == add_months(
        "month_start", -1
    )
    previous_count = when(
        is_consecutive_month, lag("message_count").over(phone_window)
    ).otherwise(0)
    # Each task keeps only its local top N rows per month before the shuffle for this window.
    rank_window = Window.partitionBy("month_start").orderBy(
        desc("message_count"), "phone_number"
    )
    top_contacts = (
        monthly.withColumn("previous_count", previous_count)
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= validate_limit(limit))
        .join(totals, "month_start")
    )
    return with_contact_name(top_contacts, contacts).select(
        "month_start",
        col("position").cast("long"),
        "phone_number",
        "contact_name",
        "message_count",
        (col("message_count") / col("month_total")).alias("share"),
        "previous_count",
    )


def _count_messages_by_period(messages_with_day: DataFrame) -> DataFrame:
    """Compute daily message counts and emit them once per grain: day, month and total."""
    day = col("day")
    daily = messages_with_day.groupBy(day).agg(
        count("*").alias("message_count"),
        *direction_counts(),
        count_if(is_unread_incoming()).alias("unread_count"),
    )
    periods = array(_day_period(day), _month_period(day), _total_period())
    return daily.select("*", inline(periods))


def _count_conversations_by_period(messages_with_day: DataFrame) -> DataFrame:
    """Return partial counts that sum to the distinct conversation count for each period.

    A phone number's active days in a month are encoded as an integer bitmask, so the shuffle has
    one row per number and month instead of per day. Each number counts towards the total only in
    its first month.
    """
    month = col("month")
    day_bit = expr("shiftleft(1, coalesce(dayofmonth(day), 1) - 1)")
    phone_window = Window.partitionBy("phone_number").orderBy(month)
    bitmask_counts = (
        messages_with_day.filter(has_phone())
        .groupBy("phone_number", trunc("day", "month").alias("month"))
        .agg(bit_or(day_bit).alias("active_days"))
        .withColumn("is_first_month", row_number().over(phone_window) == 1)
        .groupBy(month, "active_days", "is_first_month")
        .agg(count("*").alias("conversations"))
    )
    bits = sequence(lit(0), lit(30))
    offsets = F.filter(bits, lambda bit: bit_get("active_days", bit) == 1)
    day_periods = transform(
        offsets, lambda offset: _day_period(date_add(month, offset))
    )
    rollup_periods = array(
        _month_period(month), when(col("is_first_month"), _total_period())
    )
    return bitmask_counts.select(
        "conversations", inline(concat(day_periods, array_compact(rollup_periods)))
    )


def _period(grain: str, label: Column) -> Column:
    return struct(
        lit(grain).alias("grain"), coalesce(label, lit(NO_TIME)).alias("period")
    )


def _day_period(day: Column) -> Column:
    return _period("day", day.cast("string"))


def _month_period(day: Column) -> Column:
    return _period("month", month_label(day))


def _total_period() -> Column:
    return _period("total", lit("all"))


def segment_usage(messages: DataFrame) -> DataFrame:
    """Count messages, wide-encoded messages and SMS segments per number, direction and month."""
    text = col("message")
    is_wide_encoded = col("is_wide")
    month_start = trunc(day_of(col("received_at")), "month").alias("month_start")
    return (
        messages.filter(text.isNotNull() & (is_incoming() | is_outgoing()))
        .withColumn("is_wide", is_wide(text))
        .groupBy("phone_number", "direction", month_start)
        .agg(
            count("*").alias("message_count"),
            count_if(is_wide_encoded).alias("wide_count"),
            F.sum(segment_count(text, is_wide_encoded)).alias("segment_count"),
        )
    )
