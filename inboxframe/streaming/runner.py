"""Run streaming queries with Spark's file sink, which commits each micro-batch exactly once."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from inboxframe.distributed.concurrency import run_concurrently
from inboxframe.sources.folders import Folder
from inboxframe.sources.message_log import has_stored_log
from inboxframe.sources.table_set import TableSet
from inboxframe.sources.tables import resolve_output_folder, stream_table


@dataclass(frozen=True)
class StreamOptions:
    """Batch size, trigger and compaction options for a streaming query.

    ``files_per_batch`` limits the input files per micro-batch. Setting ``every`` to a trigger
    interval such as ``"1 minute"`` keeps the query running. ``compact`` merges the changes from
    previous runs into one table before starting, which makes reads cheaper.
    """

    files_per_batch: int | None = None
    every: str | None = None
    compact: bool = False

    def read(self, spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
        """Read an input table as a stream. Raises if a stored log has superseded its files."""
        if table_name == "messages" and has_stored_log(spark, data_dir):
            raise ValueError(
                f"A stream of the message files would miss the changes in the stored log of "
                f"{data_dir}. Use stream_live_inbox or a batch job, which read that log."
            )
        return stream_table(spark, data_dir, table_name, self.files_per_batch)

    def start(self, writer: DataStreamWriter, location: str) -> StreamingQuery:
        """Start a query that writes to ``location``, with its checkpoint in a sibling folder."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return writer.trigger(**trigger).start(
            location, checkpointLocation=_progress(location)
        )


def has_started(spark: SparkSession, location: str) -> bool:
    """Return whether a checkpoint exists for ``location``, in which case a batch may be replayed."""
    return Folder(spark, _progress(location)).exists()


def await_any_termination(spark: SparkSession, *queries: StreamingQuery) -> None:
    """Wait until any of the queries finishes or fails, then stop the others."""

    def await_and_stop_all(query: StreamingQuery) -> None:
        try:
            query.awaitTermination()
        finally:
            for query_to_stop in queries:
                query_to_stop.stop()

    if len(queries) == 1:
        await_and_stop_all(*queries)
    else:
        run_concurrently(spark, await_and_stop_all, queries)


def open_job_tables(
    spark: SparkSession, output: str | None, job: str, **job_params: object
) -> TableSet:
    """Open a job's tables. Raises if they were written by another job or with other ``job_params``."""
    tables = TableSet(spark, resolve_output_folder(spark, output, job))
    owner = {"job": job, **job_params}
    if tables.version and tables.notes.get("owner") != owner:
        raise ValueError(
            f"{tables.location} was not written by {owner}; use another folder"
        )
    tables.notes["owner"] = owner
    return tables


def _progress(location: str) -> str:
    return f"{location}_progress"
