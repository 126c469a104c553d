"""Jobs that update the stored message log.

``log`` is the log directory. If no log exists there, one is initialized from the messages in the
data directory. Each job commits its changes atomically at the end and is safe to rerun.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from inboxframe.distributed.checkpoints import checkpoint
from inboxframe.distributed.joins import materialize_for_join
from inboxframe.functions.phones import short_code_key
from inboxframe.functions.times import utc_now
from inboxframe.operators import read_state, reports, upkeep
from inboxframe.operators.differences import diff_logs
from inboxframe.operators.events import parse_received_events, find_unlogged_replies
from inboxframe.operators.inbox import inbox, compute_read_horizons
from inboxframe.operators.threads import DEFAULT_THREAD_LIMIT
from inboxframe.plans.log_changes import (
    apply_diff,
    apply_read_requests,
    apply_targets_by_event_time,
    ingest_received,
    move_to_archive,
    record_sends,
)
from inboxframe.sources.inputs import read_inputs
from inboxframe.sources.message_log import (
    ARCHIVED,
    LOG_FOLDER,
    ROWS_PER_FILE,
    MessageLog,
    read_messages,
)
from inboxframe.sources.tables import read_table

SYNC_CHANGES = "sync_changes"


def mark_read(
    spark: SparkSession,
    data_dir: str,
    log: str | None = None,
    *,
    phone: str,
    now: datetime | None = None,
) -> DataFrame:
    """Mark one conversation as read, by default at the current time, and return the updated log."""
    message_log = MessageLog.open(spark, data_dir, log)
    phone_numbers = list(
        spark.sql("VALUES (0)").select(short_code_key(lit(phone))).first()
    )
    open_rows = message_log.open_table.of_numbers(phone_numbers)
    message_log.open_table.settle(
        phone_numbers, read_state.mark_read(open_rows, phone, now or utc_now())
    )
    message_log.commit()
    return message_log.read()


def mark_read_many(
    spark: SparkSession, data_dir: str, log: str | None = None
) -> DataFrame:
    """Apply all mark-read requests and return the updated log."""
    requests = read_table(spark, data_dir, "read_requests")
    message_log = MessageLog.open(spark, data_dir, log)
    apply_read_requests(message_log, requests)
    message_log.commit()
    return message_log.read()


def replay_read_requests(
    spark: SparkSession, data_dir: str, log: str | None = None
) -> DataFrame:
    """Replay mark-read requests by event time and return the updated log."""
    targets = read_state.get_read_targets(read_table(spark, data_dir, "read_requests"))
    message_log = MessageLog.open(spark, data_dir, log)
    apply_targets_by_event_time(message_log, targets)
    message_log.commit()
    return message_log.read()


def render_mark_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the confirmation text for each mark-read request."""
    return reports.render_mark_read(
        *read_inputs(spark, data_dir, "read_requests", "contacts")
    )


def record_outgoing(
    spark: SparkSession, data_dir: str, log: str | None = None
) -> DataFrame:
    """Append every successful send, with its text, and return the updated log."""
    requests, receipts = read_inputs(spark, data_dir, "send_requests", "receipts")
    message_log = MessageLog.open(spark, data_dir, log)
    record_sends(message_log, requests, receipts)
    message_log.commit()
    return message_log.read()


def ingest_incoming(
    spark: SparkSession, data_dir: str, log: str | None = None
) -> DataFrame:
    """Append and return incoming messages from gateway events, skipping those already logged."""
    events = read_table(spark, data_dir, "gateway_events")
    message_log = MessageLog.open(spark, data_dir, log)
    appended = ingest_received(message_log, checkpoint(parse_received_events(events)))
    message_log.commit()
    return appended


def apply_requests_refresh_inbox(
    spark: SparkSession, data_dir: str, log: str | None = None
) -> DataFrame:
    """Apply mark-read requests, record sends, then commit the log and refreshed inbox together."""
    contacts, read_requests, send_requests, receipts = read_inputs(
        spark, data_dir, "contacts", "read_requests", "send_requests", "receipts"
    )
    message_log = MessageLog.open(spark, data_dir, log)
    apply_read_requests(message_log, read_requests)
    record_sends(message_log, send_requests, receipts)
    horizons = materialize_for_join(
        compute_read_horizons(message_log.read(archived=False))
    )
    refreshed_inbox = message_log.tables.overwrite(
        "inbox", inbox(message_log.open_rows(), contacts, horizons)
    )
    message_log.commit()
    return refreshed_inbox


def compact_log(
    spark: SparkSession,
    data_dir: str,
    log: str | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Compact the log so that single-conversation reads scan less data, and return it."""
    message_log = MessageLog.open(spark, data_dir, log)
    message_log.compact(rows_per_file)
    message_log.commit()
    return message_log.read()


def repair_read_horizons(
    spark: SparkSession, data_dir: str, log: str | None = None
) -> DataFrame:
    """Backfill sent replies missing from the log and return the resulting read horizon changes."""
    events = read_table(spark, data_dir, "gateway_events")
    message_log = MessageLog.open(spark, data_dir, log)
    existing_messages = message_log.read()
    appended = message_log.append(find_unlogged_replies(events, existing_messages))
    message_log.commit()
    return upkeep.compute_horizon_shifts(existing_messages, appended)


def sync_log(spark: SparkSession, copy_dir: str, snapshot_dir: str) -> DataFrame:
    """Sync the log in ``copy_dir`` from the log in ``snapshot_dir`` and return the changes.

    A single commit applies the changes to the copy and appends them to its ``sync_changes`` table,
    tagged with a ``sync_run`` number, so rerunning the job is a no-op.
    """
    snapshot = read_messages(spark, snapshot_dir)
    message_log = MessageLog.open(spark, copy_dir, f"{copy_dir}/{LOG_FOLDER}")
    sync_run = lit(message_log.tables.version + 1).alias("sync_run")
    change_records = diff_logs(message_log.read(), snapshot).select("*", sync_run)
    differences = message_log.tables.append(SYNC_CHANGES, change_records).drop(
        "sync_run"
    )
    if not differences.isEmpty():
        apply_diff(message_log, differences, snapshot)
    message_log.commit()
    return differences


def archive_log(
    spark: SparkSession,
    data_dir: str,
    log: str | None = None,
    *,
    cut: datetime,
    archive: str | None = None,
    thread_length: int = DEFAULT_THREAD_LIMIT,
) -> DataFrame:
    """Archive read messages older than ``cut`` without changing any inbox, feed or default thread.

    Returns all rows with their ``tier``. Jobs that need the full history still read both tiers.
    The archive is stored in the log directory unless the first run specifies another location.
    Rows are moved in a single commit, and no rows are written if none qualify. Run ``compact_log``
    to reclaim the space they used in the live tier.
    """
    message_log = MessageLog.open(spark, data_dir, log)
    archive_dir = message_log.tables.notes.setdefault("archive", archive)
    if archive and archive != archive_dir:
        raise ValueError(f"This log is archived in {archive_dir or 'its own folder'}")
    move_to_archive(message_log, cut, thread_length, archive_dir)
    message_log.commit()
    live_messages = message_log.read(archived=False).withColumn("tier", lit("live"))
    if ARCHIVED not in message_log.tables:
        return live_messages
    return live_messages.unionByName(
        message_log.tables.read(ARCHIVED).withColumn("tier", lit("archive"))
    )
