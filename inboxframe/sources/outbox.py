"""The outbox: JSON files of gateway payloads, which a separate sender delivers.

Spark never calls the gateway directly, because a task retry would send duplicate messages. The
sender should deduplicate on ``request_id``, since a failed streaming task can leave an uncommitted
file that only Spark's readers know to ignore.
"""

from pyspark.sql import DataFrame, SparkSession

from inboxframe.sources.folders import Folder
from inboxframe.sources.table_set import TableSet

OUTBOX_SCHEMA = "request_id bigint, payload string"

_QUEUED = "queued_requests"
_IS_COMPLETE = "ledger_is_complete"


def read_outbox(spark: SparkSession, location: str) -> DataFrame:
    """Read the queued entries that the sender has not yet removed."""
    return spark.read.schema(OUTBOX_SCHEMA).json(location, mode="FAILFAST")


def check_writer_mode(spark: SparkSession, location: str, streaming: bool) -> None:
    """Raise if batch and streaming writers would share an outbox and enqueue duplicates."""
    conflicting_marker = "_SUCCESS" if streaming else "_spark_metadata"
    if Folder(spark, location).has(conflicting_marker):
        existing_mode = "batch" if streaming else "streaming"
        raise ValueError(f"The outbox {location} belongs to the {existing_mode} job")


def enqueue(entries_df: DataFrame, location: str, ledger: TableSet) -> None:
    """Append entries whose ``request_id`` was never queued, and commit their IDs to the ledger.

    Deduplication uses the ledger, so the sender can safely delete delivered entries. The outbox is
    read only to backfill a ledger that may be incomplete after an interrupted run.
    """
    spark = entries_df.sparkSession
    key_cols = ["request_id"]
    check_writer_mode(spark, location, streaming=False)
    if not ledger.notes.get(_IS_COMPLETE) and Folder(spark, location).exists():
        ledger.append_missing(
            _QUEUED, read_outbox(spark, location).select(key_cols).distinct(), key_cols
        )
    ledger.notes[_IS_COMPLETE] = False
    ledger.commit()
    new_entries_df = ledger.missing_from(_QUEUED, entries_df, key_cols)
    new_entries_df.write.mode("append").json(location)
    ledger.append(_QUEUED, new_entries_df.select(key_cols), key_cols)
    ledger.notes[_IS_COMPLETE] = True
    ledger.commit()
