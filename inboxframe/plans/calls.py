"""Batch jobs that process a client's raw tool calls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from inboxframe.distributed.checkpoints import checkpoint, scratch_scope
from inboxframe.operators import call_timeline
from inboxframe.operators.calls import (
    ARGUMENT_COLUMNS,
    TOOLS,
    calls_to,
    rejected_calls,
    validate_calls,
)
from inboxframe.operators.replay import replay_calls
from inboxframe.session import settings
from inboxframe.sources.inputs import read_inputs
from inboxframe.sources.tables import (
    resolve_output_folder,
    read_table,
    write_table,
    write_tables,
)

# Every shuffle feeds a persisted table, so its files can be deleted before garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Replies contain repeated runs of lines with increasing numbers, which this encoding compresses well.
_PARQUET_COMPRESSION_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.writer.version": "v2",
}


def route_tool_calls(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate calls, write one typed table per tool and quarantine rejected calls."""
    validated = checkpoint(validate_calls(read_table(spark, data_dir, "tool_calls")))
    write_tables(
        resolve_output_folder(spark, output, "route_tool_calls"),
        quarantined_calls=rejected_calls(validated),
        **{f"{tool}_calls": calls_to(validated, tool) for tool in TOOLS},
    )
    return validated.select("call_id", "tool", "verdict", *ARGUMENT_COLUMNS)


def replay_tool_calls(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay all calls in chronological order and write the replies and the final log.

    Returns the union of three tables, identified by the ``part`` column. ``replies`` holds each
    call's reply in numbered chunks, and ``final_log`` holds the log after the replay.
    ``inbox_lines`` stores each inbox body line once, with the range of steps whose reply contains it.
    """
    with settings(spark, _SHUFFLE_CLEANUP_CONF), scratch_scope(spark):
        replay = replay_calls(
            *read_inputs(spark, data_dir, "tool_calls", "messages", "contacts")
        )
        tables = vars(replay)
        with settings(spark, _PARQUET_COMPRESSION_CONF):
            written_tables = write_tables(
                resolve_output_folder(spark, output, "replay_tool_calls"), **tables
            )
    replies, inbox_lines, final_log = (
        table.select(lit(name).alias("part"), "*")
        for name, table in zip(tables, written_tables)
    )
    return replies.unionByName(inbox_lines, allowMissingColumns=True).unionByName(
        final_log, allowMissingColumns=True
    )


def inbox_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a change feed of the differences between consecutive inbox calls."""
    inputs = read_inputs(spark, data_dir, "tool_calls", "call_receipts", "messages")
    output_dir = resolve_output_folder(spark, output, "inbox_changes")
    return write_table(
        call_timeline.inbox_changes(*inputs), output_dir, "inbox_changes"
    )
