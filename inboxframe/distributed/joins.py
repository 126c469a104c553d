"""Equi-joins optimized for skewed keys and for selective lookups that match few rows."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    floor,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from inboxframe.distributed.checkpoints import checkpoint, materialize
from inboxframe.distributed.slicing import find_skewed_groups

# Salts can hash to the same partition. Using more, smaller salt buckets limits the resulting skew.
SALTS_PER_SLICE = 8
ROWS_PER_BLOCK = 128
BLOCKS_PER_STRIDE = 8192
# Maximum size of a key bitmap in 64-bit words, regardless of the number of keys.
BITMAP_WORDS = 1 << 22


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the broadcast join threshold."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(estimated_bytes)) <= threshold


def materialize_for_join(agg_df: DataFrame) -> DataFrame:
    """Materialize an aggregate estimated as too large to broadcast, so joins use its actual size.

    Spark estimates an aggregate's size from its input, and would otherwise shuffle the other side
    of the join before discovering that a broadcast join was possible.
    """
    return agg_df if fits_broadcast(agg_df) else materialize(agg_df, "aggregate")


def check_key_types(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``TypeError`` if join key types differ, since equal values would hash differently."""
    mismatched = [
        key for key in keys if left.schema[key].dataType != right.schema[key].dataType
    ]
    if mismatched:
        raise TypeError(f"Join keys differ in type: {', '.join(mismatched)}")


def filter_non_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with any null key. Unlike ``dropna``, this supports predicate pushdown."""
    return reduce(DataFrame.where, map(isnotnull, keys), df)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the key columns from ``left``."""
    aliases = {key: f"_other_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def join_salted(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    like: DataFrame | None = None,
) -> DataFrame:
    """Run a null-safe join, salting any keys that are skewed in ``left``.

    Spark broadcasts ``right`` if it is small enough. Otherwise, hot keys are found by sampling.
    Their rows in ``left`` are salted by input partition id, which is stable across task retries,
    and only their rows in ``right`` are replicated per salt. If given, ``like`` is sampled instead
    of ``left``. It can be any DataFrame with a similar key distribution that is cheaper to scan.
    """
    check_key_types(left, right, keys)
    if fits_broadcast(right):
        return join_null_safe(left, right, keys, how)
    is_hot_key, num_slices = find_skewed_groups(left if like is None else like, keys)
    if num_slices == 1:
        return join_null_safe(left, right, keys, how)
    num_salts = when(is_hot_key, num_slices * SALTS_PER_SLICE).otherwise(1)
    salted = left.withColumn("_salt", spark_partition_id() % num_salts)
    replicated = right.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return join_null_safe(salted, replicated, [*keys, "_salt"], how).drop("_salt")


def lookup(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    like: DataFrame | None = None,
) -> DataFrame:
    """Run ``join_salted`` with standard SQL null semantics, where null keys never match."""
    return join_salted(left, filter_non_null_keys(right, keys), keys, how, like)


def join_skewed_lookup(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    like: DataFrame | None = None,
) -> DataFrame:
    """Run a left ``lookup`` where the keys of ``right`` may also be skewed.

    For those hot keys the roles are swapped: ``right`` is salted and the matching rows of ``left``
    are replicated per salt. The keys are known to exist in ``right``, so an inner join is safe.
    """
    right = filter_non_null_keys(right, keys)
    if fits_broadcast(right):
        return lookup(left, right, keys)
    is_hot_key, num_slices = find_skewed_groups(right, keys)
    if num_slices == 1:
        return lookup(left, right, keys, like=like)
    left = checkpoint(left)
    num_salts = num_slices * SALTS_PER_SLICE
    salt = pmod(F.hash(spark_partition_id(), *right.columns), num_salts)
    salted = right.filter(is_hot_key).withColumn("_salt", salt)
    all_salts = explode(sequence(lit(0), lit(num_salts - 1)))
    skewed_df = (
        left.filter(is_hot_key)
        .withColumn("_salt", all_salts)
        .join(salted, [*keys, "_salt"])
    )
    unskewed_df = lookup(
        left.filter(~is_hot_key), right.filter(~is_hot_key), keys, like=like
    )
    return unskewed_df.unionByName(skewed_df.drop("_salt"))


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter a large table to the keys in ``keys_df`` with a selective, null-safe semi join."""
    candidates = prefilter_by_keys(df, keys_df)
    if fits_broadcast(keys_df):
        return candidates
    return join_salted(
        candidates, keys_df.distinct(), keys_df.columns, "left_semi", like=df
    )


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter ``df`` to the keys in ``keys_df`` without shuffling it, allowing false positives.

    If ``keys_df`` is too large to broadcast, a bounded-size bitmap of its key hashes is
    broadcast instead.
    """
    keys = keys_df.columns
    if fits_broadcast(keys_df):
        return join_null_safe(df, keys_df, keys, "left_semi")
    word_index = pmod(xxhash64(*keys), BITMAP_WORDS)
    bit_mask = call_function("shiftleft", lit(1).cast("long"), pmod(F.hash(*keys), 64))
    bitmap = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    is_set = (word_index == col("_word")) & (bit_mask.bitwiseAND(col("_bits")) != 0)
    return df.join(broadcast(bitmap), is_set, "left_semi")


def join_range(
    ranges_df: DataFrame,
    numbered_df: DataFrame,
    keys: Sequence[str],
    number: str,
    first: Column,
    last: Column,
) -> DataFrame:
    """Join on ``keys`` where ``number`` is between ``first`` and ``last``, inclusive.

    Both sides are binned into blocks of consecutive numbers and joined on the block. Cost scales
    with the output size rather than ranges times rows, and a hot key is spread across tasks.
    """

    def block_id(position: Column) -> Column:
        return floor(position / ROWS_PER_BLOCK)

    # Generate block ids in strides so ranges over billions of rows stay within array size limits.
    strides = sequence(block_id(first), block_id(last), lit(BLOCKS_PER_STRIDE))
    stride_end = least(col("_stride") + BLOCKS_PER_STRIDE - 1, block_id(last))
    binned_ranges = (
        ranges_df.filter(first <= last)
        .withColumn("_stride", explode(strides))
        .withColumn("_block", explode(sequence("_stride", stride_end)))
    )
    binned_rows = numbered_df.withColumn("_block", block_id(col(number)))
    return (
        lookup(binned_ranges, binned_rows, [*keys, "_block"], "inner")
        .filter(col(number).between(first, last))
        .drop("_stride", "_block")
    )
