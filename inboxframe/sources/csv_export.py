"""Read and write database-style CSV exports of the message log.

Files are UTF-8 with a header and LF line endings. Quoted fields escape quotes by doubling them
and may contain line breaks. An unquoted empty field is null, and ``""`` is an empty string.
Multiline fields make a file unsplittable, so export a large log as many files.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StringType, StructField, StructType

from inboxframe.distributed.checkpoints import checkpoint
from inboxframe.schemas import SCHEMAS

CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_export(messages_df: DataFrame, location: str) -> None:
    """Write the log's declared columns in the format that ``read_export`` loads."""
    writer = messages_df.select(SCHEMAS["messages"].names).write.options(**CSV_OPTIONS)
    writer.option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(location)


def read_export(spark: SparkSession, location: str) -> tuple[DataFrame, DataFrame]:
    """Return the parsed rows, and the ``source_file`` and ``raw_record`` of corrupt records.

    The read fails if a file's header does not match the declared columns in order.
    """
    message_schema = SCHEMAS["messages"]
    read_schema = StructType([*message_schema, StructField("raw_record", StringType())])
    # Spark parses any field equal to nullValue as null, quoted or not. With a random sentinel
    # that matches no real value, only unquoted empty fields become null.
    records_df = (
        spark.read.schema(read_schema)
        .options(
            **CSV_OPTIONS,
            multiLine=True,
            enforceSchema=False,
            nullValue=uuid.uuid4().hex
        )
        .option("columnNameOfCorruptRecord", "raw_record")
        .csv(location)
    )
    is_corrupt = col("raw_record").isNotNull()
    # Checkpoint to parse all columns once: Spark validates only the columns that a query reads.
    parsed_df = checkpoint(
        records_df.withColumn(
            "source_file", when(is_corrupt, col("_metadata.file_path"))
        )
    )
    return (
        parsed_df.filter(~is_corrupt).select(message_schema.names),
        parsed_df.filter(is_corrupt).select("source_file", "raw_record"),
    )
