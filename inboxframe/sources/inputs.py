"""Load job inputs by table name."""

from pyspark.sql import DataFrame, SparkSession

from inboxframe.distributed.concurrency import run_concurrently
from inboxframe.sources.message_log import read_messages
from inboxframe.sources.tables import read_table


def read_inputs(
    spark: SparkSession, data_dir: str, *table_names: str, archived: bool = True
) -> list[DataFrame]:
    """Read and validate tables from a data folder concurrently.

    ``messages`` resolves to the current message log. Pass ``archived=False`` if the job never
    needs archived rows.
    """

    def read_input(table_name: str) -> DataFrame:
        if table_name == "messages":
            return read_messages(spark, data_dir, archived)
        return read_table(spark, data_dir, table_name)

    return run_concurrently(spark, read_input, table_names)
