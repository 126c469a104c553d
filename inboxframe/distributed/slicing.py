"""Range-partition a table's largest groups into ordered slices, each sized for about one task."""

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    floor,
    from_json,
    get,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    rand,
    reverse,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from inboxframe.distributed.checkpoints import checkpoint

SLICE = "_slice"
MIN_SLICE_ROWS_SETTING = "spark.inboxframe.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 1000
MIN_SLICES = 32
MAX_SLICES = 16384
SAMPLES_PER_SLICE = 16

_JSON_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_SAMPLE_CACHE: WeakKeyDictionary[DataFrame, dict[tuple[str, ...], Counter]] = (
    WeakKeyDictionary()
)


@dataclass(frozen=True)
class SlicedGroups:
    """Expressions over the group keys that give whether a group was split and its slice ids."""

    is_cut: Column
    slices: Column


@dataclass(frozen=True)
class _SliceBoundary:
    """A slice's sampled upper bound, stored as its group hash and JSON-encoded sort position."""

    group: int
    place: str


def sort_key(order: Sequence[str]) -> Column:
    """Build a struct that sorts by the given columns in ascending order with nulls last."""
    fields = [part for name in order for part in (isnull(name), col(name))]
    return struct(*(field.alias(f"f{index}") for index, field in enumerate(fields)))


def long_array(values: Sequence[int]) -> Column:
    """Build a constant bigint array from JSON, since ``lit`` makes one JVM call per element."""
    return from_json(lit(str(list(values))), "array<bigint>")


def with_slices(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> tuple[DataFrame, SlicedGroups | None]:
    """Add the ``SLICE`` column, which is non-decreasing along ``order`` within each group.

    A bounded sample identifies large groups and their slice boundaries. Sampling affects only load
    balance, never results. There are at most ``MAX_SLICES`` boundaries, and unsplit groups get
    slice 0. Also returns which groups were split, or None if no splitting was needed.
    """
    sort_cols = list(order[:1])
    bounds = _sample_boundaries(df, keys, sort_cols)
    if len(set(bounds)) < len(bounds):
        # Ties on the leading sort column span more than one slice and may be exact duplicates.
        # Add a unique id as a tiebreaker, and checkpoint it so it is stable across later scans.
        df = checkpoint(df.withColumn("_serial", monotonically_increasing_id()))
        sort_cols = [*order, "_serial"]
        bounds = _sample_boundaries(df, keys, sort_cols)
    if not bounds:
        return df.withColumn(SLICE, lit(0)).drop("_serial"), None
    sliced_groups = _build_sliced_groups(
        _group_hash(keys), [bound.group for bound in bounds]
    )
    keyed_df = df.withColumn(
        "_place", when(sliced_groups.is_cut, _place(keys, sort_cols))
    )
    return (
        _with_boundary_count(keyed_df, bounds).drop("_serial", "_place"),
        sliced_groups,
    )


def find_skewed_groups(df: DataFrame, keys: Sequence[str]) -> tuple[Column, int]:
    """Return a predicate for groups larger than one slice, and the largest group's slice count.

    The sample is cached per DataFrame and keys, so multiple joins reuse it.
    """
    cached_counts = _SAMPLE_CACHE.setdefault(df, {})
    if tuple(keys) not in cached_counts:
        cached_counts[tuple(keys)] = Counter(
            b.group for b in _sample_boundaries(df, keys, [])
        )
    bound_counts = cached_counts[tuple(keys)]
    return (
        _group_hash(keys).isin(sorted(bound_counts)),
        max(bound_counts.values(), default=0) + 1,
    )


def _group_hash(keys: Sequence[str]) -> Column:
    return xxhash64(*keys) if keys else lit(0).cast("long")


def _place(keys: Sequence[str], sort_cols: Sequence[str]) -> Column:
    return struct(_group_hash(keys).alias("group"), sort_key(sort_cols).alias("key"))


def _sample_boundaries(
    df: DataFrame, keys: Sequence[str], sort_cols: Sequence[str]
) -> list[_SliceBoundary]:
    """Return sorted, evenly spaced slice boundaries for each large group, using a single scan.

    Rows are downsampled and randomly assigned to a fixed number of buckets, then one row is drawn
    per bucket. This bounds the sample size without knowing the row count, which it also estimates.
    """
    conf = df.sparkSession.conf
    num_slices = min(
        max(2 * int(conf.get("spark.sql.shuffle.partitions")), MIN_SLICES), MAX_SLICES
    )
    min_slice_rows = int(conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS)))
    num_buckets = num_slices * SAMPLES_PER_SLICE
    fraction = min(SAMPLES_PER_SLICE / min_slice_rows, 1.0)
    sample = (
        df.select(*dict.fromkeys([*keys, *sort_cols]))
        .sample(fraction, seed=0)
        .select(
            _place(keys, sort_cols).alias("place"), rand(seed=1 << 32).alias("draw")
        )
        .groupBy(floor(col("draw") * num_buckets))
        .agg(min_by("place", "draw").alias("place"), count("*").alias("size"))
        .orderBy("place")
        .limit(num_buckets)
        .select(
            "place.group",
            to_json("place", _JSON_TIMESTAMP_OPTIONS).alias("place"),
            "size",
        )
        .collect()
    )
    estimated_rows = sum(row.size for row in sample) / fraction
    if estimated_rows <= min_slice_rows:
        return []
    step = math.ceil(len(sample) * max(1 / num_slices, min_slice_rows / estimated_rows))
    by_group = groupby(
        (_SliceBoundary(row.group, row.place) for row in sample),
        key=attrgetter("group"),
    )
    return [
        bound
        for _, candidates in by_group
        for bound in list(candidates)[step - 1 : -1 : step]
    ]


def _build_sliced_groups(
    group_hash: Column, boundary_groups: list[int]
) -> SlicedGroups:
    is_split = group_hash.isin(sorted(set(boundary_groups)))
    group_array = long_array(boundary_groups)
    first = array_position(group_array, group_hash) - 1
    last = len(boundary_groups) + 1 - array_position(reverse(group_array), group_hash)
    slice_ids = when(is_split, sequence(first, last).cast("array<int>")).otherwise(
        lit([0])
    )
    return SlicedGroups(is_split, slice_ids)


def _with_boundary_count(df: DataFrame, bounds: list[_SliceBoundary]) -> DataFrame:
    """Count the boundaries before each row, using a binary search unrolled into generated code."""
    bounds_json = "[" + ",".join(bound.place for bound in bounds) + "]"
    key_type = df.schema["_place"].dataType.toNullable()
    bound_keys = from_json(
        lit(bounds_json), ArrayType(key_type), _JSON_TIMESTAMP_OPTIONS
    )
    slice_id, row_key = col(SLICE), col("_place")
    df = df.withColumns({SLICE: lit(0), "_place": row_key.cast(key_type)})
    for step in (1 << bit for bit in reversed(range(len(bounds).bit_length()))):
        exceeds_bound = get(bound_keys, slice_id + (step - 1)) < row_key
        df = df.withColumn(SLICE, slice_id + when(exceeds_bound, step).otherwise(0))
    return df
