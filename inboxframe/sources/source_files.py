"""Detect new files in an externally written table and verify that known files are unchanged."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, struct

from inboxframe.sources.folders import Folder
from inboxframe.sources.tables import empty_dataframe

FILE_PATH = "_metadata.file_path"
FILE_TIME = "unix_millis(_metadata.file_modification_time)"


class ChangedFilesError(RuntimeError):
    """Raised when a log's source files were modified or deleted after ingestion."""


def list_files(spark: SparkSession, location: str) -> DataFrame:
    """List the ``path``, ``size`` and ``modified`` time of a table's files without opening them."""
    parent, _, name = location.rpartition("/")
    if not Folder(spark, parent).has(name):
        return empty_dataframe(spark, "path string, size long, modified long")
    files_df = spark.read.format("binaryFile").load(location, recursiveFileLookup=True)
    return files_df.selectExpr(
        f"{FILE_PATH} AS path", "length AS size", f"{FILE_TIME} AS modified"
    )


def find_added_files(
    current_df: DataFrame, known_df: DataFrame, allow_missing: bool
) -> list[Row]:
    """Compare two ``list_files`` results and return new files, regardless of modification time.

    Raises ``ChangedFilesError`` if a known file was modified, or if it was deleted and
    ``allow_missing`` is false.
    """
    current_stats_df, known_stats_df = (
        files_df.select("path", struct("size", "modified").alias(name))
        for name, files_df in (("now", current_df), ("before", known_df))
    )
    joined_df = current_stats_df.join(
        known_stats_df, "path", "left" if allow_missing else "full"
    )
    changed_files = joined_df.filter(~col("now").eqNullSafe(col("before"))).collect()
    for file in changed_files:
        if file.before:
            raise ChangedFilesError(
                f"{file.path} was changed or removed since the log took it in. "
                "Restore the file, or start a new log."
            )
    return [Row(path=file.path, **file.now.asDict()) for file in changed_files]
