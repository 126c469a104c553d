"""A merge-on-read table that a stream updates by appending a new version of each changed row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, isnull, lit, max_by
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from inboxframe.distributed.joins import join_null_safe, join_salted
from inboxframe.sources.folders import Folder
from inboxframe.sources.table_set import TableSet
from inboxframe.streaming.runner import StreamOptions, await_any_termination
from inboxframe.streaming.state import OVERFLOW, VERSION

# Optional change stream column. True means that the key was deleted from the table.
IS_TOMBSTONE = "is_withdrawn"
# Optional, non-decreasing column. A key's overflow values at or below this cutoff have expired.
EXPIRED_UNTIL = "expired_until"

_METADATA_COLUMNS = (VERSION, IS_TOMBSTONE, EXPIRED_UNTIL)
_SNAPSHOT = "snapshot"


class LiveTable:
    """A live table as of the last micro-batch. It can be opened while its stream is running.

    Changes are partitioned by generation. Compaction replaces a generation with a snapshot of one
    row per key and starts the next. Generations do not depend on wall-clock time, so a change
    cannot be written to a partition that readers skip.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._tables = tables = TableSet(spark, location)
        self.parameters = tables.notes["owner"]
        self._key = tables.notes["key"]
        schema = StructType.fromJson(tables.notes["schema"])
        generation = tables.notes["generation"]
        reader = spark.read.schema(
            f"{schema.toDDL()}, generation long, is_overflow boolean"
        )
        changes = reader.parquet(f"{location}/changes").filter(
            col("generation") == generation
        )
        self._versions = (
            changes.filter(~col("is_overflow")).select(schema.names).drop(OVERFLOW)
        )
        if _SNAPSHOT in tables:
            self._versions = self._versions.unionByName(tables.read(_SNAPSHOT))
        self._new_overflow = None
        if Folder(spark, f"{location}/changes/generation={generation}").has(
            "is_overflow=true"
        ):
            self._new_overflow = changes.filter("is_overflow").select(
                *self._key, OVERFLOW
            )

    def current(self) -> DataFrame:
        """Return the latest version of each key."""
        return self._latest().drop(*_METADATA_COLUMNS)

    def current_where(self, condition: Column) -> DataFrame:
        """Return ``current`` rows matching a selective filter. Other rows are read only for keys."""
        latest_versions = self._latest().select(*self._key, VERSION)
        matching_rows = join_null_safe(
            self._versions.filter(condition),
            latest_versions,
            latest_versions.columns,
            "inner",
        )
        return matching_rows.drop(*_METADATA_COLUMNS)

    def overflow(self) -> DataFrame | None:
        """Return the blocks of values spilled from per-key state, or None if nothing was spilled."""
        if OVERFLOW not in self._tables:
            return self._new_overflow
        compacted = self._tables.read(OVERFLOW)
        return (
            compacted
            if self._new_overflow is None
            else compacted.unionByName(self._new_overflow)
        )

    def compact(self) -> None:
        """Compact all changes into a snapshot sorted by key. The stream must be stopped.

        Expired overflow is dropped, so a burst of messages stops slowing queries once marked read.
        """
        snapshot = self._tables.overwrite(_SNAPSHOT, self._latest(), self._key)
        if (blocks := self.overflow()) is not None:
            self._tables.overwrite(OVERFLOW, self._unexpired(blocks, snapshot))
        self._tables.notes["generation"] += 1
        self._tables.commit()

    def _unexpired(self, blocks: DataFrame, snapshot: DataFrame) -> DataFrame:
        if EXPIRED_UNTIL not in snapshot.columns:
            return blocks
        expired_until = col(EXPIRED_UNTIL)
        cutoffs = snapshot.filter(expired_until.isNotNull()).select(
            *self._key, expired_until
        )
        unexpired_values = F.filter(
            OVERFLOW, lambda value: expired_until.isNull() | (value > expired_until)
        )
        return (
            join_salted(blocks, cutoffs, self._key, "left")
            .select(*self._key, unexpired_values.alias(OVERFLOW))
            .filter(array_size(OVERFLOW) > 0)
        )

    def _latest(self) -> DataFrame:
        value_columns = (
            name for name in self._versions.columns if name not in self._key
        )
        latest_values = (max_by(name, VERSION).alias(name) for name in value_columns)
        latest_rows = self._versions.groupBy(self._key).agg(*latest_values)
        return (
            latest_rows.filter(~col(IS_TOMBSTONE))
            if IS_TOMBSTONE in latest_rows.columns
            else latest_rows
        )


def start_publishing(
    tables: TableSet, changes: DataFrame, key: Sequence[str], pace: StreamOptions
) -> StreamingQuery:
    """Start writing ``aggregate_by_key`` output to a live table at the location of ``tables``."""
    if "generation" not in tables.notes:
        schema = changes.schema.toNullable().jsonValue()
        tables.notes.update(schema=schema, key=list(key), generation=0)
        tables.commit()
    elif pace.compact:
        LiveTable(tables.spark, tables.location).compact()
        tables = TableSet(tables.spark, tables.location)
    partition_columns = {
        "generation": lit(tables.notes["generation"]),
        "is_overflow": isnull(VERSION),
    }
    writer = (
        changes.withColumns(partition_columns)
        .writeStream.format("parquet")
        .partitionBy(*partition_columns)
    )
    return pace.start(writer, f"{tables.location}/changes")


def publish(
    tables: TableSet, changes: DataFrame, key: Sequence[str], pace: StreamOptions
) -> LiveTable:
    """Write changes to a live table until the query terminates, then return the table."""
    await_any_termination(tables.spark, start_publishing(tables, changes, key, pace))
    return LiveTable(tables.spark, tables.location)
