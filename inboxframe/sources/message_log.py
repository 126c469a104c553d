"""The stored message log, which supports appends and read-state updates without a full rewrite."""

from functools import partial, reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import desc, lit

from inboxframe.distributed.joins import filter_non_null_keys
from inboxframe.functions.messages import MESSAGE_KEY, is_unread
from inboxframe.operators.read_state import (
    mark_read_by_event_time,
    get_read_targets,
    apply_earliest_read_at,
)
from inboxframe.sources.folders import Folder
from inboxframe.sources.log_tail import (
    QUARANTINED_EVENTS,
    RECEIVED,
    SENT,
    TIMELY_REQUESTS,
    COMPLETE_SEND_REQUESTS,
    LogTail,
)
from inboxframe.sources.open_rows import OPEN, SETTLED, SOURCE_FILES, OpenRows
from inboxframe.sources.source_files import (
    FILE_PATH,
    FILE_TIME,
    find_added_files,
    list_files,
)
from inboxframe.sources.table_set import TableSet, build_in_predicate
from inboxframe.sources.tables import (
    empty_dataframe,
    resolve_output_folder,
    read_table,
    table_location,
)

LOG_FOLDER = "message_log"
ROWS_PER_FILE = 2_000_000
LOG_SORT_COLUMNS = ("phone_number", "received_at")
KEYS_SCHEMA = "message_id string, phone_number string, request_id long"

ARCHIVED = "archived_messages"
APPLIED_READ_REQUESTS = "applied_read_requests"
REJECTED_READ_REQUESTS = "rejected_read_requests"
RECORDED_SENDS = "recorded_sends"

_TAIL = "tail"
_INITIAL_ROW_FILTERS = {SETTLED: "read_at IS NOT NULL", OPEN: "read_at IS NULL"}


class MessageLog:
    """A log tiered into settled (read, immutable) rows, open rows and an optional archive.

    Read-state updates touch only open rows. When the log alone cannot show that a request was
    applied, a ledger in ``tables`` records it, and ``commit`` publishes both atomically.
    """

    def __init__(self, tables: TableSet):
        self.tables = tables
        self.open_table = OpenRows(tables)
        self.tail = (
            LogTail(tables, **tables.notes[_TAIL]) if _TAIL in tables.notes else None
        )

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        data_dir: str,
        location: str | None,
        resuming: str | None = None,
    ) -> "MessageLog":
        """Open the log at ``location`` for writing, or initialize it from ``data_dir``.

        A new log references the files of ``messages.parquet`` in place until it is compacted.
        Source files added since the last run are ingested. A streaming tail is merged into the
        tables unless it belongs to the ``resuming`` job and there are no new source files.
        """
        log = cls(TableSet(spark, resolve_output_folder(spark, location, LOG_FOLDER)))
        if OPEN in log.tables:
            new_files = log._late_files()
            if log.tail and (new_files or log.tail.job != resuming):
                log._absorb_tail()
            if new_files:
                log.add(log._rows_of(new_files))
                new_files_df = spark.createDataFrame(
                    new_files, log.tables.schema(SOURCE_FILES)
                )
                log.tables.append(SOURCE_FILES, new_files_df.coalesce(1))
        elif has_stored_log(spark, data_dir):
            log.add(read_messages(spark, data_dir))
        else:
            log._adopt(data_dir)
        return log

    def read(self, archived: bool = True) -> DataFrame:
        """Read the log. Inboxes, feeds and default threads can safely pass ``archived=False``."""
        archive_tables = [ARCHIVED] if archived and ARCHIVED in self.tables else []
        if self.tail is None:
            return self.tables.read(SETTLED, OPEN, *archive_tables)
        return self.tables.read(SETTLED, *archive_tables).unionByName(self.open_rows())

    def stored_rows(self) -> DataFrame:
        """Return the settled and open rows without applying the tail."""
        return self.tables.read(SETTLED, OPEN)

    def open_rows(self) -> DataFrame:
        """Return rows with mutable read state, with the tail's messages and requests applied."""
        open_df = reduce(
            DataFrame.unionByName, self._streamed_rows(), self.tables.read(OPEN)
        )
        tail_tables = self.tail.tables if self.tail else {}
        if COMPLETE_SEND_REQUESTS in tail_tables:
            targets_df = get_read_targets(
                tail_tables[COMPLETE_SEND_REQUESTS]
            ).distinct()
            new_targets_df = self.tables.missing_from(
                APPLIED_READ_REQUESTS, targets_df, targets_df.columns
            )
            return apply_earliest_read_at(open_df, new_targets_df)
        if TIMELY_REQUESTS in tail_tables:
            targets_df = get_read_targets(tail_tables[TIMELY_REQUESTS])
            if APPLIED_READ_REQUESTS in self.tables:
                targets_df = targets_df.unionByName(
                    self.tables.read(APPLIED_READ_REQUESTS)
                )
            return mark_read_by_event_time(open_df, targets_df)
        return open_df

    def keys_since(self, version: int) -> DataFrame | None:
        """Return message keys and request IDs written after ``version``, without deduplicating."""
        key_dfs, tiers = [], (SETTLED, OPEN, ARCHIVED)
        for names, key_cols in (
            (tiers, MESSAGE_KEY),
            ((RECORDED_SENDS,), ["request_id"]),
        ):
            all_parts = (
                part for name in names for part in self.tables.parts.get(name, ())
            )
            if parts := [part for part in all_parts if part.version > version]:
                key_dfs.append(
                    filter_non_null_keys(
                        self.tables.scan(names[0], parts).select(key_cols), key_cols
                    )
                )
        if not key_dfs:
            return None
        union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
        return reduce(
            union_by_name, key_dfs, empty_dataframe(self.tables.spark, KEYS_SCHEMA)
        )

    def add(self, df: DataFrame, **extra_by_tier: DataFrame) -> None:
        """Append rows to the settled or open tier by read state. All log columns are required.

        Each tier scans and filters ``df``, plus any DataFrame under its name in ``extra_by_tier``.
        """
        for name, condition in _INITIAL_ROW_FILTERS.items():
            candidates_df = (
                df.unionByName(extra_by_tier[name]) if name in extra_by_tier else df
            )
            self.tables.append(name, candidates_df.filter(condition))

    def append(self, unread_df: DataFrame) -> DataFrame:
        """Append new unread rows and return them as read back from storage."""
        return self.tables.append(OPEN, self.with_log_columns(unread_df))

    def exclude(self, condition: str) -> None:
        """Logically delete rows matching a SQL condition from every tier."""
        for name in (SETTLED, OPEN, ARCHIVED):
            if name in self.tables:
                self.tables.exclude(name, condition)

    def with_log_columns(self, df: DataFrame) -> DataFrame:
        """Select exactly the log's columns, filling missing ones with null."""
        schema = self.tables.schema(OPEN)
        missing_fields = [field for field in schema if field.name not in df.columns]
        null_cols = {
            field.name: lit(None).cast(field.dataType) for field in missing_fields
        }
        return df.withColumns(null_cols).select(schema.names)

    def accept(self, read_requests_df: DataFrame) -> DataFrame:
        """Record read requests, rejecting those with a null phone, and return the new targets."""
        rejected_df = read_requests_df.filter("phone IS NULL").select(
            "phone", "requested_at"
        )
        self.tables.append_missing(
            REJECTED_READ_REQUESTS, rejected_df.distinct(), ["requested_at"]
        )
        targets_df = get_read_targets(read_requests_df).distinct()
        return self.tables.append_missing(
            APPLIED_READ_REQUESTS, targets_df, targets_df.columns
        )

    def attach(self, job: str, packed_df: DataFrame) -> LogTail:
        """Register the job's sink as the log tail and commit, unless a tail is already attached."""
        if self.tail is None:
            schema = packed_df.schema.toNullable().jsonValue()
            metadata = {
                "job": job,
                "generation": self.tables.version + 1,
                "schema": schema,
            }
            self.tables.notes[_TAIL], self.tail = metadata, LogTail(
                self.tables, **metadata
            )
            Folder(self.tables.spark, self.tail.location).create()
            self.commit()
        return self.tail

    def compact(self, rows_per_file: int = ROWS_PER_FILE) -> None:
        """Rewrite unarchived rows sorted by phone number and time to enable row group skipping.

        Range partitioning on both columns spreads a hot key across many tasks and files. Each
        ledger is also compacted into a single folder.
        """
        tables = self.tables
        for name, parts in list(tables.parts.items()):
            df = tables.read(name)
            if name in _INITIAL_ROW_FILTERS:
                tables.overwrite(
                    name, df, LOG_SORT_COLUMNS, maxRecordsPerFile=rows_per_file
                )
            elif name != ARCHIVED and len(parts) > 1:
                tables.overwrite(name, df)
        self.open_table.forget_layout()

    def commit(self) -> None:
        """Commit all pending changes."""
        self.tables.commit()

    def with_late_rows(self, archived: bool = True) -> DataFrame:
        """Read the log, including rows from source files that have not been ingested yet."""
        new_files = self._late_files()
        return (
            self.read(archived).unionByName(self._rows_of(new_files))
            if new_files
            else self.read(archived)
        )

    def _adopt(self, data_dir: str) -> None:
        spark = self.tables.spark
        schema = read_table(spark, data_dir, "messages").schema
        source_path = Folder(spark, table_location(data_dir, "messages")).qualified()
        files_df = self.tables.append(SOURCE_FILES, list_files(spark, source_path))
        max_modified = files_df.orderBy(desc("modified")).first().modified
        self.tables.notes.update(
            {SOURCE_FILES: source_path, "adopted_until": max_modified}
        )
        for name, condition in _INITIAL_ROW_FILTERS.items():
            self.tables.add(
                name, schema, source_path, condition, f"{FILE_TIME} <= {max_modified}"
            )

    def _late_files(self) -> list[Row]:
        """Return source files not yet ingested, and exclude backdated ones from in-place scans."""
        tables = self.tables
        source_path = self.tables.notes.get(SOURCE_FILES)
        if source_path is None:
            return []
        # Cache the tables' file listings first, so the listing below covers every file they scan.
        self.stored_rows()
        is_in_use = source_path in tables.folders_in_use(*_INITIAL_ROW_FILTERS)
        new_files = find_added_files(
            list_files(tables.spark, source_path),
            tables.read(SOURCE_FILES),
            not is_in_use,
        )
        if backdated_paths := [
            file.path
            for file in new_files
            if file.modified <= tables.notes["adopted_until"]
        ]:
            for name in _INITIAL_ROW_FILTERS:
                tables.exclude(
                    name, build_in_predicate(FILE_PATH, backdated_paths), source_path
                )
        return new_files

    def _rows_of(self, files: list[Row]) -> DataFrame:
        reader = self.tables.spark.read.schema(self.tables.schema(OPEN))
        source_df = reader.parquet(self.tables.notes[SOURCE_FILES])
        return source_df.filter(
            build_in_predicate(FILE_PATH, (file.path for file in files))
        )

    def _streamed_rows(self) -> list[DataFrame]:
        tail_tables = self.tail.tables if self.tail else {}
        record_types = (name for name in (RECEIVED, SENT) if name in tail_tables)
        return [
            self.with_log_columns(tail_tables[name].drop("request_id"))
            for name in record_types
        ]

    def _absorb_tail(self) -> None:
        tail_tables = self.tail.tables
        if COMPLETE_SEND_REQUESTS in tail_tables:
            # Keep the rows open: a late-arriving request could still move read_at earlier.
            self.open_table.replace(self.open_rows(), stays_open=lit(True))
            self.accept(tail_tables[COMPLETE_SEND_REQUESTS])
        elif TIMELY_REQUESTS in tail_tables:
            self.open_table.replace(self.open_rows(), stays_open=is_unread())
            self.accept(tail_tables[TIMELY_REQUESTS])
        else:
            self.append(reduce(DataFrame.unionByName, self._streamed_rows()))
        if SENT in tail_tables:
            self.tables.append(RECORDED_SENDS, tail_tables[SENT].select("request_id"))
        if QUARANTINED_EVENTS in tail_tables:
            quarantined_df = tail_tables[QUARANTINED_EVENTS]
            self.tables.append_missing(QUARANTINED_EVENTS, quarantined_df, ["event_id"])
        self.tail = None
        del self.tables.notes[_TAIL]


def read_messages(
    spark: SparkSession, data_dir: str, archived: bool = True
) -> DataFrame:
    """A data folder's messages: ``messages.parquet`` with the changes of its stored log, if any."""
    tables = TableSet(spark, f"{data_dir}/{LOG_FOLDER}")
    if not tables.version:
        return read_table(spark, data_dir, "messages")
    return MessageLog(tables).with_late_rows(archived)


def has_stored_log(spark: SparkSession, data_dir: str) -> bool:
    """Whether ``messages.parquet`` alone no longer tells the state of a data folder."""
    return TableSet(spark, f"{data_dir}/{LOG_FOLDER}").version > 0
