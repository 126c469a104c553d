"""Streaming jobs for the outbox, sent messages, delivery status and send timeouts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, nullif

from inboxframe.distributed.checkpoints import new_scratch_path
from inboxframe.functions.sends import is_accepted, is_sendable
from inboxframe.functions.times import (
    MIN_TIME_SENTINEL,
    epoch_micros,
    from_epoch_micros,
)
from inboxframe.operators.events import parse_delivery_reports
from inboxframe.operators.sends import (
    build_outbox_entries,
    recorded_sends,
    get_sendable_texts,
)
from inboxframe.sources.buckets import read_buckets, write_buckets
from inboxframe.sources.folders import Folder
from inboxframe.sources.outbox import check_writer_mode, read_outbox
from inboxframe.sources.tables import resolve_output_folder, read_table
from inboxframe.streaming.live_table import IS_TOMBSTONE, publish
from inboxframe.streaming.matching import matched_sends
from inboxframe.streaming.runner import (
    StreamOptions,
    open_job_tables,
    await_any_termination,
)
from inboxframe.streaming.state import (
    VERSION,
    aggregate_by_key,
    max_field,
    latest,
    lowest,
    deduplicate_within_partitions,
)

GATEWAY_TIMEOUT = timedelta(seconds=30)

_REQUEST_KEY = ["request_id"]


def stream_outbox(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Write each approved request to ``<output>/outbox`` exactly once, as it arrives."""
    outbox_path = f"{resolve_output_folder(spark, output, 'stream_outbox')}/outbox"
    check_writer_mode(spark, outbox_path, streaming=True)
    requests = pace.read(spark, data_dir, "send_requests").filter(is_sendable())
    entries = build_outbox_entries(
        deduplicate_within_partitions(requests, _REQUEST_KEY)
    )
    await_any_termination(
        spark, pace.start(entries.writeStream.format("json"), outbox_path)
    )
    return read_outbox(spark, outbox_path)


def stream_record_outgoing(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: StreamOptions = StreamOptions(),
    follow_requests: bool = False,
) -> DataFrame:
    """Record successful sends in ``<output>/sent_messages`` as their receipts arrive.

    By default, receipts are joined to a snapshot of the requests taken at startup, and only IDs
    are kept in state. Set ``follow_requests`` to stream the requests as well. In that mode either
    side may arrive first, each micro-batch accesses only its own IDs, and message text is evicted
    from state once it is matched.
    """
    tables = open_job_tables(
        spark, output, "stream_record_outgoing", follow_requests=follow_requests
    )
    receipts = pace.read(spark, data_dir, "receipts")
    if follow_requests:
        sent_messages = matched_sends(
            pace.read(spark, data_dir, "send_requests"), receipts
        )
    else:
        requests = get_sendable_texts(read_table(spark, data_dir, "send_requests"))
        if pace.every or pace.files_per_batch:
            requests = _copartition_with_state(requests)
        sent_messages = recorded_sends(
            requests,
            deduplicate_within_partitions(receipts.filter(is_accepted()), _REQUEST_KEY),
        )
    if not tables.version:
        tables.commit()
    output_path = f"{tables.location}/sent_messages"
    await_any_termination(
        spark, pace.start(sent_messages.writeStream.format("parquet"), output_path)
    )
    return spark.read.schema(sent_messages.schema).parquet(output_path)


def stream_delivery_status(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain the latest delivery status of each sent message, handling out-of-order events."""
    tables = open_job_tables(spark, output, "stream_delivery_status")
    occurred_at = coalesce(
        epoch_micros(col("deciding.occurred_at")), lit(MIN_TIME_SENTINEL)
    )
    fields = {
        "deciding": latest(col("deciding").withField("occurred_at", occurred_at), 1),
        "sent_at": lowest(epoch_micros(col("sent_at"))),
        "delivered_at": lowest(epoch_micros(col("delivered_at"))),
    }
    reports = parse_delivery_reports(pace.read(spark, data_dir, "gateway_events"))
    latest_report = col("deciding")[0]
    changes = aggregate_by_key(reports, ["message_id"], fields).select(
        "message_id",
        VERSION,
        latest_report["state"].alias("state"),
        from_epoch_micros(
            nullif(latest_report["occurred_at"], lit(MIN_TIME_SENTINEL))
        ).alias("state_at"),
        latest_report["reason"].alias("reason"),
        *(
            from_epoch_micros(col(name)).alias(name)
            for name in ("sent_at", "delivered_at")
        ),
    )
    return publish(tables, changes, ["message_id"], pace).current()


def stream_send_timeouts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Flag approved sends with no on-time receipt, and retract the flag if one arrives later."""
    tables = open_job_tables(spark, output, "stream_send_timeouts")
    requests = pace.read(spark, data_dir, "send_requests").filter(is_sendable())
    send_events = requests.unionByName(
        pace.read(spark, data_dir, "receipts"), allowMissingColumns=True
    )
    timestamp_cols = {name: col(name) for name in ("requested_at", "completed_at")}
    fields = {
        name: max_field(epoch_micros(column)) for name, column in timestamp_cols.items()
    }
    requested_at, completed_at = timestamp_cols.values()
    is_on_time = (completed_at <= requested_at + lit(GATEWAY_TIMEOUT)).eqNullSafe(True)
    changes = (
        aggregate_by_key(
            send_events, _REQUEST_KEY, {"phone": max_field(col("phone")), **fields}
        )
        .withColumns(
            {name: from_epoch_micros(column) for name, column in timestamp_cols.items()}
        )
        .filter(requested_at.isNotNull() & (~is_on_time | (col(VERSION) > 1)))
        .select(
            *_REQUEST_KEY,
            VERSION,
            "phone",
            *timestamp_cols,
            is_on_time.alias(IS_TOMBSTONE),
        )
    )
    return publish(tables, changes, _REQUEST_KEY, pace).current()


def _copartition_with_state(requests: DataFrame) -> DataFrame:
    """Bucket requests to match the receipts' partitioning, so micro-batches don't shuffle them."""
    spark = requests.sparkSession
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = Folder(spark, new_scratch_path(spark, "sendable")).qualified()
    write_buckets(requests, folder, "request_id", num_buckets)
    return read_buckets(spark, folder, requests.schema, "request_id", num_buckets)
