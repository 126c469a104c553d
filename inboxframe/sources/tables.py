"""Read input tables with their declared schemas and write plain Parquet output tables.

A data folder stores each table as ``<name>.parquet``, either a single file or a folder of files.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from inboxframe.distributed.checkpoints import new_result_path
from inboxframe.distributed.concurrency import run_concurrently
from inboxframe.schemas import SCHEMAS, validate_schema
from inboxframe.sources.folders import Folder


def table_location(data_dir: str, name: str) -> str:
    """Return the path of a table inside a data folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, declared columns first. Raises ``SchemaError`` if validation fails."""
    location = table_location(data_dir, name)
    schema = validate_schema(name, spark.read.parquet(location).schema)
    return spark.read.schema(schema).parquet(location)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the declared columns of an input table as a streaming file source."""
    location = table_location(data_dir, name)
    try:
        validate_schema(name, spark.read.parquet(location).schema)
    except AnalysisException as error:
        # An empty folder has no schema to validate yet.
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
    # By default, Spark ignores files more than a week older than the newest one.
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", "36500d")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if Folder(spark, location).exists():
        return reader.parquet(location)
    # The streaming file source accepts a single file only as a glob pattern.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


def resolve_output_folder(spark: SparkSession, output: str | None, job: str) -> str:
    """Return ``output`` if set, otherwise a new path for the job in the shared folder."""
    return output or new_result_path(spark, job)


def write_table(
    df: DataFrame, folder: str, name: str, partition_by: str | None = None
) -> DataFrame:
    """Write a new table to a folder and read it back. Never overwrites an existing table."""
    location = table_location(folder, name)
    df.write.parquet(location, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def write_tables(folder: str, **tables: DataFrame) -> list[DataFrame]:
    """Write new tables concurrently and return the stored tables in argument order."""
    spark = next(iter(tables.values())).sparkSession
    return run_concurrently(
        spark, lambda name: write_table(tables[name], folder, name), tables
    )
