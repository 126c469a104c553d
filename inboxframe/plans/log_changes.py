"""Idempotent updates to the stored log.

None of these functions commit, so a job can combine several updates in a single commit.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, isnull, lit, sequence

from inboxframe.distributed.checkpoints import checkpoint
from inboxframe.distributed.joins import filter_by_keys
from inboxframe.functions.messages import MESSAGE_KEY, is_unread
from inboxframe.functions.times import timestamp_literal
from inboxframe.operators import read_state, upkeep
from inboxframe.operators.events import find_unlogged_messages, filter_invalid_events
from inboxframe.operators.sends import sent_messages
from inboxframe.sources.log_tail import QUARANTINED_EVENTS
from inboxframe.sources.message_log import (
    ARCHIVED,
    LOG_SORT_COLUMNS,
    RECORDED_SENDS,
    MessageLog,
)
from inboxframe.sources.open_rows import OPEN, SETTLED
from inboxframe.sources.table_set import build_in_predicate

# Batches of up to this many requests use bucket lookups. Larger ones are joined to all open rows.
SMALL_REQUEST_THRESHOLD = 8

# Rows that gain more duplicates than this are read from the snapshot in parallel, not exploded.
MAX_REPEATED = 1000

_MONTH = "coalesce(left(string(received_at), 7), '')"
_MONTH_AND_STATE = f"concat({_MONTH}, if(read_at IS NULL, ' unread', ' read'))"
_TIER = f"if(read_at IS NULL, '{OPEN}', '{SETTLED}')"


def apply_read_requests(log: MessageLog, read_requests: DataFrame) -> None:
    """Mark the requested conversations as read, skipping requests applied by earlier runs."""
    targets = log.accept(read_requests)
    first_targets = targets.take(SMALL_REQUEST_THRESHOLD + 1)
    if len(first_targets) > SMALL_REQUEST_THRESHOLD:
        earliest_requests = read_state.get_earliest_requests(targets).toDF(
            "phone_number", "_requested_at"
        )
        updated_rows = read_state.set_read_at(
            log.open_table.joined(earliest_requests), col("_requested_at")
        )
        log.open_table.replace(updated_rows, stays_open=isnull("_requested_at"))
    elif phone_numbers := [target.phone_number for target in first_targets]:
        open_rows = log.open_table.of_numbers(phone_numbers)
        log.open_table.settle(
            phone_numbers, read_state.mark_conversations_read(open_rows, targets)
        )


def apply_targets_by_event_time(log: MessageLog, targets: DataFrame) -> None:
    """Mark open rows as read if they had arrived by the time of their conversation's request."""
    log.open_table.replace(
        read_state.mark_read_by_event_time(log.open_rows(), targets), is_unread()
    )


def record_sends(
    log: MessageLog, send_requests: DataFrame, receipts: DataFrame
) -> DataFrame:
    """Append successful sends that are not yet recorded, and return the appended rows."""
    sent = sent_messages(send_requests, receipts)
    new_sends = checkpoint(
        log.tables.missing_from(RECORDED_SENDS, sent, ["request_id"])
    )
    log.tables.append(RECORDED_SENDS, new_sends.select("request_id"))
    return log.append(new_sends.drop("request_id"))


def ingest_received(log: MessageLog, received_events: DataFrame) -> DataFrame:
    """Append and return received messages missing from the log. Quarantine invalid events."""
    log.tables.append_missing(
        QUARANTINED_EVENTS, filter_invalid_events(received_events), ["event_id"]
    )
    received_keys = received_events.filter("is_usable").select(MESSAGE_KEY)
    existing_keys = filter_by_keys(log.read().select(MESSAGE_KEY), received_keys)
    return log.append(find_unlogged_messages(received_events, existing_keys))


def move_to_archive(
    log: MessageLog, cutoff: datetime, thread_length: int, archive_dir: str | None
) -> None:
    """Archive settled rows that no listing needs, rewriting only the affected months."""
    bounds = upkeep.archival_bounds(log.read(archived=False), cutoff, thread_length)
    settled = log.tables.read(SETTLED)
    candidates = upkeep.with_archivable_flag(
        settled.filter(col("received_at") < timestamp_literal(cutoff)), bounds
    )
    archivable_rows = candidates.filter("is_archivable").drop("is_archivable")
    if months := [
        month for (month,) in archivable_rows.selectExpr(_MONTH).distinct().collect()
    ]:
        flagged_rows = upkeep.with_archivable_flag(
            settled.filter(build_in_predicate(_MONTH, months)), bounds
        )
        retained_rows = flagged_rows.filter(~col("is_archivable")).drop("is_archivable")
        log.tables.append(
            ARCHIVED, archivable_rows, LOG_SORT_COLUMNS, under=archive_dir
        )
        log.tables.exclude(SETTLED, build_in_predicate(_MONTH, months))
        log.tables.append(SETTLED, retained_rows, LOG_SORT_COLUMNS)


def apply_diff(log: MessageLog, differences: DataFrame, snapshot: DataFrame) -> None:
    """Sync the log to a snapshot, given their differences from ``diff_logs``.

    Added rows are appended. Parquet files are immutable, so deleting a row replaces all rows with
    the same month and read state with those from the snapshot. The snapshot is scanned only for
    tiers that need such a replacement, which is rare for the settled tier.
    """
    count_delta = col("copies_after") - col("copies_before")
    rewrite_diffs = differences.filter(~count_delta.between(1, MAX_REPEATED))
    tier_by_month_state = dict(
        rewrite_diffs.selectExpr(_MONTH_AND_STATE, _TIER).distinct().collect()
    )
    is_replaced = build_in_predicate(_MONTH_AND_STATE, tier_by_month_state)
    added_rows = differences.filter(f"NOT {is_replaced}").withColumn(
        "_copy", explode(sequence(lit(1), count_delta))
    )
    replacements = log.with_log_columns(snapshot.filter(is_replaced))
    log.exclude(is_replaced)
    log.add(
        log.with_log_columns(added_rows),
        **dict.fromkeys(tier_by_month_state.values(), replacements),
    )
