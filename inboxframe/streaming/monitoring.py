"""Streaming jobs that incrementally maintain hourly traffic counts and overdue message alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, zeroifnull

from inboxframe.functions.messages import (
    has_phone,
    has_timestamp,
    is_incoming,
    is_outgoing,
)
from inboxframe.functions.times import epoch_micros, hour_start, from_epoch_micros
from inboxframe.streaming.live_table import publish
from inboxframe.streaming.overdue import PERIOD_KEY, overdue_changes, read_overdue
from inboxframe.streaming.runner import StreamOptions, open_job_tables
from inboxframe.streaming.state import (
    VERSION,
    aggregate_by_key,
    deduplicate_within_partitions,
    total,
)


def stream_hourly_traffic(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain message counts and exact distinct conversation counts per hour."""
    tables = open_job_tables(spark, output, "stream_hourly_traffic")
    timestamped = pace.read(spark, data_dir, "messages").filter(has_timestamp())
    messages = timestamped.withColumn(
        "hour", epoch_micros(hour_start(col("received_at")))
    )
    hour_phone_pairs = messages.filter(has_phone()).select("hour", "phone_number")
    distinct_pairs = deduplicate_within_partitions(
        hour_phone_pairs, hour_phone_pairs.columns
    ).distinct()
    events = messages.select("hour", "direction").unionByName(
        distinct_pairs, allowMissingColumns=True
    )
    count_fields = {
        "message_count": total(~has_phone()),
        "incoming_count": total(is_incoming()),
        "outgoing_count": total(is_outgoing()),
        "conversations": total(has_phone()),
    }
    changes = aggregate_by_key(events, ["hour"], count_fields).select(
        from_epoch_micros(col("hour")).alias("hour_start"),
        VERSION,
        *(zeroifnull(name).alias(name) for name in count_fields),
    )
    return publish(tables, changes, ["hour_start"], pace).current()


def stream_overdue_messages(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Alert on incoming messages that were neither read nor answered within 24 hours.

    Deadlines are compared with the maximum event time seen. A late-arriving reply clears the alert
    if it was sent within the deadline.
    """
    tables = open_job_tables(spark, output, "stream_overdue_messages")
    changes = overdue_changes(pace.read(spark, data_dir, "messages"))
    return read_overdue(publish(tables, changes, PERIOD_KEY, pace))
