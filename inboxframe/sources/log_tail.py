"""The message log tail: streaming output written since the log's tables were last updated.

The stream uses Spark's file sink, so a micro-batch is part of the log as soon as the sink commits
it. The tail is merged on read until a different writer merges it into the log's tables.
"""

from dataclasses import dataclass
from functools import cached_property, partial, reduce

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql.functions import col, isnotnull, lit, struct
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter
from pyspark.sql.types import StructType

from inboxframe.sources.table_set import TableSet

# Record types. Read requests apply to whole conversations or only to rows up to the request time.
RECEIVED = "received"
SENT = "sent"
QUARANTINED_EVENTS = "quarantined_events"
COMPLETE_SEND_REQUESTS = "whole_requests"
TIMELY_REQUESTS = "timely_requests"


@dataclass(frozen=True)
class LogTail:
    """One ``generation`` partition of a job's sink. Earlier generations are already merged."""

    log: TableSet
    job: str
    generation: int
    schema: dict

    @property
    def location(self) -> str:
        """The sink's output path."""
        return f"{self.log.location}/streams/{self.job}"

    @cached_property
    def tables(self) -> dict[str, DataFrame]:
        """The tail's DataFrames by record type, all as of the same micro-batch."""
        return self._unpacked(self._rows(self.log.spark.read).filter(self._is_own()))

    def follow(self) -> dict[str, DataFrame]:
        """Return ``tables`` as streaming DataFrames."""
        return self._unpacked(
            self._rows(self.log.spark.readStream).filter(self._is_own())
        )

    def history(self, record_type: str) -> DataFrame:
        """Read the job's records of one type across all generations, including merged ones."""
        return self._unpacked(self._rows(self.log.spark.read))[record_type]

    def writer(self, df: DataFrame) -> DataStreamWriter:
        """Build a single writer for ``packed`` rows so that all record types commit atomically."""
        df = df.withColumn("generation", lit(self.generation))
        return df.writeStream.format("parquet").partitionBy("generation")

    def _rows(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        schema = StructType.fromJson(self.schema).add("generation", "long")
        return reader.schema(schema).parquet(self.location)

    def _is_own(self) -> Column:
        return col("generation") == self.generation

    def _unpacked(self, df: DataFrame) -> dict[str, DataFrame]:
        record_types = StructType.fromJson(self.schema).names
        return {
            name: df.filter(isnotnull(name)).select(f"{name}.*")
            for name in record_types
        }


def packed(streams: dict[str, DataFrame]) -> DataFrame:
    """Union streams, wrapping each row in a struct column named after its stream."""
    struct_dfs = (df.select(struct("*").alias(name)) for name, df in streams.items())
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), struct_dfs)
