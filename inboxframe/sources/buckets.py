"""Bucketed Parquet storage for shuffle-free joins."""

import math
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    asc,
    col,
    concat_ws,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from inboxframe.distributed.joins import SALTS_PER_SLICE

SLOT = "_slot"


def write_buckets(
    df: DataFrame, location: str, key: str, num_buckets: int, *partition_cols: str
) -> None:
    """Write a new bucketed folder, optionally partitioned, via a short-lived catalog table."""
    table_name = f"buckets_{uuid.uuid4().hex}"
    writer = (
        df.write.partitionBy(*partition_cols).bucketBy(num_buckets, key).sortBy(key)
    )
    writer.saveAsTable(table_name, "parquet", path=location)
    df.sparkSession.sql(f"DROP TABLE {table_name}")


def read_buckets(
    spark: SparkSession, location: str, schema: StructType, key: str, num_buckets: int
) -> DataFrame:
    """Read the output of ``write_buckets`` with its bucket spec visible to the planner."""
    table_name = f"buckets_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet "
        f"CLUSTERED BY ({key}) INTO {num_buckets} BUCKETS LOCATION :location",
        {"location": location},
    )
    df = spark.table(table_name).select("*")
    spark.sql(f"DROP TABLE {table_name}")
    return df


@dataclass(frozen=True)
class NumberBuckets:
    """A salted bucket layout for data that is skewed on ``phone_number``.

    The bucket key, ``SLOT``, combines the phone number with a salt. Regular keys have one salt
    value. Hot keys, whose hashes are listed in ``busy``, each have ``lanes`` salt values to spread
    their rows evenly across the buckets.
    """

    count: int
    busy: Sequence[int]
    lanes: int

    @classmethod
    def fitted(cls, df: DataFrame, num_buckets: int) -> "NumberBuckets":
        """Build a layout that salts keys exceeding half a bucket (at most ``2 * num_buckets``)."""
        shares = _estimate_hot_key_shares(df, num_buckets)
        num_salts = math.ceil(max(shares.values(), default=1) * SALTS_PER_SLICE)
        return cls(
            num_buckets,
            [key_hash for key_hash, share in shares.items() if share > 0.5],
            num_salts,
        )

    def suits(self, df: DataFrame) -> bool:
        """Return whether every salted key fits within one bucket's share of the rows.

        This is twice the threshold in ``fitted``, so borderline keys do not trigger rebucketing.
        """
        salt_counts = dict.fromkeys(self.busy, self.lanes)
        shares = _estimate_hot_key_shares(df, self.count)
        return all(
            share <= salt_counts.get(key_hash, 1) for key_hash, share in shares.items()
        )

    def placed(self, df: DataFrame) -> DataFrame:
        """Add the salted key ``SLOT``. Hashing the partition ID spreads even exact duplicates."""
        salt = pmod(F.hash(spark_partition_id(), "received_at"), self._lanes())
        return df.withColumn(SLOT, _slot(col("phone_number"), salt))

    def in_every_lane(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate lookup rows once per salt value and replace ``phone_number`` with ``SLOT``."""
        replicated_df = lookup_df.withColumn(
            "_lane", explode(sequence(lit(0), self._lanes() - 1))
        )
        salted_df = replicated_df.withColumn(
            SLOT, _slot(col("phone_number"), col("_lane"))
        )
        return salted_df.drop("phone_number", "_lane")

    def may_hold(self, phone_numbers: Sequence[str]) -> Column:
        """Build a bucket-pruning predicate. Nothing is pruned if any phone number is a hot key."""
        literals = [lit(phone_number) for phone_number in phone_numbers]
        has_hot_key = array_contains(
            array(lit(False), *map(self._is_busy, literals)), True
        )
        return has_hot_key | col(SLOT).isin(
            [_slot(literal, lit(0)) for literal in literals]
        )

    def _is_busy(self, phone_number: Column) -> Column:
        return xxhash64(phone_number).isin(list(self.busy))

    def _lanes(self) -> Column:
        return when(self._is_busy(col("phone_number")), self.lanes).otherwise(1)


def _estimate_hot_key_shares(df: DataFrame, num_buckets: int) -> dict[int, float]:
    """Map the hashes of the top ``2 * num_buckets`` phone numbers to their sizes in buckets."""
    counts_df = (
        df.select(xxhash64("phone_number").alias("number")).rollup("number").count()
    )
    top_counts = (
        counts_df.orderBy(desc("count"), asc("number"))
        .limit(2 * num_buckets + 1)
        .collect()
    )
    (_, total), *key_counts = top_counts or [(None, 0)]
    return {
        key_hash: row_count * num_buckets / total for key_hash, row_count in key_counts
    }


def _slot(phone_number: Column, salt: Column) -> Column:
    return concat_ws(":", salt, phone_number)
