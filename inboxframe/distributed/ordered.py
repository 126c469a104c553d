"""Window functions over groups that are too large for one task.

``Window.partitionBy(key)`` sends a whole group to one task. This module splits large groups into
ordered slices and evaluates the window per slice. State is carried between slices through a
one-row summary of each slice, which is aggregated before any shuffle.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc_nulls_first,
    explode,
    get,
    greatest,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    octet_length,
    row_number,
    spark_partition_id,
    struct,
    to_json,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from inboxframe.distributed.checkpoints import checkpoint, materialize
from inboxframe.distributed.joins import check_key_types, join_null_safe
from inboxframe.distributed.slicing import (
    SLICE,
    SlicedGroups,
    long_array,
    sort_key,
    with_slices,
)

MAX_BROADCAST_BYTES = 32 * 1024 * 1024


def ascending(order: Sequence[str]) -> list[Column]:
    """Return ascending sort expressions with nulls last."""
    return [asc_nulls_last(name) for name in order]


def descending(order: Sequence[str]) -> list[Column]:
    """Return descending sort expressions with nulls first, the exact reverse of ``ascending``."""
    return [desc_nulls_first(name) for name in order]


class WindowMeasure(Protocol):
    """A window function that can be computed per slice and then merged."""

    def summarize(self, order: Sequence[str]) -> Column:
        """Return the aggregate expression that summarizes one slice."""

    def carry(self, summary: Column, group_window: WindowSpec) -> Column:
        """Compute a slice's carry-over value from the summaries of its group's other slices."""

    def finish(
        self, carried: Column, slice_window: WindowSpec, order: Sequence[str]
    ) -> Column:
        """Compute each row's final value from its slice and the slice's carry-over value."""


@dataclass(frozen=True)
class _CumulativeMeasure:
    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    backward: bool

    def summarize(self, order: Sequence[str]) -> Column:
        return self.aggregate(self.value)

    def carry(self, summary: Column, group_window: WindowSpec) -> Column:
        return self.aggregate(summary).over(self._frame(group_window, [SLICE], -1))

    def finish(
        self, carried: Column, slice_window: WindowSpec, order: Sequence[str]
    ) -> Column:
        frame = self._frame(slice_window, order, Window.currentRow)
        return self.combine(self.aggregate(self.value).over(frame), carried)

    def _frame(self, window: WindowSpec, order: Sequence[str], end: int) -> WindowSpec:
        direction = descending if self.backward else ascending
        return window.orderBy(direction(order)).rowsBetween(
            Window.unboundedPreceding, end
        )


@dataclass(frozen=True)
class _OffsetMeasure:
    """A lag or lead. The value is wrapped in a struct to distinguish null from a missing row."""

    box: Column
    shift: Callable[[Column], Column]
    edge: Callable[[Column, Column], Column]

    def summarize(self, order: Sequence[str]) -> Column:
        return self.edge(self.box, sort_key(order))

    def carry(self, summary: Column, group_window: WindowSpec) -> Column:
        return self.shift(summary).over(group_window.orderBy(ascending([SLICE])))

    def finish(
        self, carried: Column, slice_window: WindowSpec, order: Sequence[str]
    ) -> Column:
        local_value = self.shift(self.box).over(slice_window.orderBy(ascending(order)))
        return coalesce(local_value, carried)["value"]


def _add_null_safe(left: Column, right: Column) -> Column:
    return zeroifnull(left) + zeroifnull(right)


def running_sum(value: Column) -> WindowMeasure:
    """Sum integers from the start of the group through the current row, treating null as 0."""
    return _CumulativeMeasure(value, F.sum, _add_null_safe, backward=False)


def running_count(condition: Column | None = None) -> WindowMeasure:
    """Count the group's rows through the current row, or only those matching ``condition``."""
    return running_sum(lit(1) if condition is None else condition.cast("int"))


def running_max(value: Column) -> WindowMeasure:
    """Compute the maximum from the start of the group through the current row."""
    return _CumulativeMeasure(value, F.max, greatest, backward=False)


def reverse_running_sum(value: Column) -> WindowMeasure:
    """Sum integers from the current row through the end of the group, treating null as 0."""
    return _CumulativeMeasure(value, F.sum, _add_null_safe, backward=True)


def reverse_running_count() -> WindowMeasure:
    """Count rows from the current row through the end of the group."""
    return _CumulativeMeasure(lit(1), F.sum, _add_null_safe, backward=True)


def reverse_running_min(value: Column) -> WindowMeasure:
    """Compute the minimum from the current row through the end of the group."""
    return _CumulativeMeasure(value, F.min, least, backward=True)


def previous_value(value: Column) -> WindowMeasure:
    """Get the value from the previous row, like ``lag``."""
    return _OffsetMeasure(struct(value.alias("value")), lag, max_by)


def next_value(value: Column) -> WindowMeasure:
    """Get the value from the next row, like ``lead``."""
    return _OffsetMeasure(struct(value.alias("value")), lead, min_by)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` in ascending ``order`` (nulls last), with large groups sliced.

    ``add`` and ``last`` can be restricted to the groups in ``only``, a DataFrame with one row per
    key whose other columns are joined to the rows. That join is on key and slice, so it avoids
    skew and shares its shuffle with the window.
    """

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    cut: SlicedGroups | None

    @property
    def rows(self) -> DataFrame:
        """The rows with all measures added so far."""
        return self.sliced.drop(SLICE)

    def add(
        self, only: DataFrame | None = None, **measures: WindowMeasure
    ) -> "OrderedGroups":
        """Add one column per measure. Chained calls share a single shuffle of the rows."""
        carry_cols = {f"_carried_{name}": measure for name, measure in measures.items()}
        if self.cut:
            df = self._with_carried(self._carried(carry_cols))
        else:
            df = self.sliced.withColumns(dict.fromkeys(carry_cols, lit(None)))
        slice_window = Window.partitionBy(self._slice_keys)
        results = {
            name: measure.finish(col(f"_carried_{name}"), slice_window, self.order)
            for name, measure in measures.items()
        }
        return replace(
            self, sliced=self._limited(df, only).withColumns(results).drop(*carry_cols)
        )

    def last(self, limit: Column, only: DataFrame | None = None) -> DataFrame:
        """Keep each group's last ``limit`` rows. The limit is a literal or a column of ``only``.

        Adds ``recency``, the row number from the end, and ``position``, the row number from the
        first retained row. Slices beyond the limit are pruned before the shuffle.
        """
        before = zeroifnull("_before")
        after = zeroifnull("_after")
        if self.cut:
            counts = self._carried(
                {"_before": running_count(), "_after": reverse_running_count()}
            )
            slices = counts if only is None else counts.join(only, list(self.keys))
            slices = (
                slices.filter(after < limit)
                .select(counts.columns)
                .withColumn("_after", after)
            )
            df = self._with_carried(slices).filter(
                ~self.cut.is_cut | isnotnull("_after")
            )
        else:
            zero = lit(0).cast("long")
            df = self.sliced.withColumns({"_before": zero, "_after": zero})
        slice_window = Window.partitionBy(self._slice_keys).orderBy(
            descending(self.order)
        )
        full_frame = slice_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        recency = after + row_number().over(slice_window)
        retained_count = least(limit, before + count("*").over(full_frame) + after)
        return (
            self._limited(df, only)
            .withColumns({"recency": recency, "position": retained_count})
            .filter(col("recency") <= limit)
            .withColumn("position", col("position") - col("recency") + 1)
            .drop(SLICE, "_before", "_after")
        )

    @property
    def _slice_keys(self) -> list[str]:
        return [SLICE, *self.keys]

    def _carried(self, measures: dict[str, WindowMeasure]) -> DataFrame:
        """Compute carry-over values for each slice of the split groups, one column per measure."""
        window = Window.partitionBy(*self.keys)
        return (
            self.sliced.filter(self.cut.is_cut)
            .groupBy(self._slice_keys)
            .agg(
                *(
                    item.summarize(self.order).alias(name)
                    for name, item in measures.items()
                )
            )
            .withColumns(
                {name: item.carry(col(name), window) for name, item in measures.items()}
            )
        )

    def _with_carried(self, carry_df: DataFrame) -> DataFrame:
        """Join the carry-over values to the rows, broadcasting them if they are small enough.

        There are at most two rows per slice boundary, but variable-length values can be any size.
        """
        join_hint = "broadcast"
        if _is_variable_length(carry_df.drop(*self._slice_keys).schema):
            carry_df = materialize(carry_df, "carried")
            size_bytes = zeroifnull(F.sum(octet_length(to_json(struct("*")))))
            if carry_df.agg(size_bytes).first()[0] > MAX_BROADCAST_BYTES:
                join_hint = "merge"
        return join_null_safe(
            self.sliced, carry_df.hint(join_hint), self._slice_keys, "left"
        )

    def _limited(self, df: DataFrame, only: DataFrame | None) -> DataFrame:
        if only is None:
            return df
        check_key_types(df, only, self.keys)
        if not self.cut:
            return df.join(only, list(self.keys))
        return df.join(
            only.withColumn(SLICE, explode(self.cut.slices)), self._slice_keys
        )


def _is_variable_length(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return any(_is_variable_length(field.dataType) for field in data_type)
    return isinstance(data_type, StringType | BinaryType | ArrayType | MapType)


def build_ordered_groups(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> OrderedGroups:
    """Group and order rows for window measures. Null keys form their own group.

    ``df`` is scanned more than once, so it should be checkpointed or cheap to recompute.
    """
    sliced_df, sliced_groups = with_slices(df, keys, order)
    return OrderedGroups(sliced_df, keys, order, sliced_groups)


def sort_with_position(df: DataFrame, order: Sequence[Column]) -> OrderedGroups:
    """Sort ``df`` globally in parallel and add a 1-based ``position`` column.

    Each partition of the sort becomes a slice. Partition order is preserved, so writing the
    result's ``rows`` produces files whose names follow the sort order.
    """
    id_cols = {SLICE: spark_partition_id(), "position": monotonically_increasing_id()}
    # Break ties by input partition id so large runs of equal rows can be split across partitions.
    sorted_df = df.withColumn("_origin", spark_partition_id()).orderBy(
        *order, "_origin"
    )
    indexed_df = checkpoint(sorted_df.drop("_origin").withColumns(id_cols))
    partitions = sorted(
        indexed_df.groupBy(SLICE).agg(count("*"), F.min("position")).collect()
    )
    starts = accumulate((size for _, size, _ in partitions), initial=1)
    offset_map = {
        index: start - min_id for (index, _, min_id), start in zip(partitions, starts)
    }
    offsets = [
        offset_map.get(index, 0) for index in range(max(offset_map, default=0) + 1)
    ]
    position = col("position") + get(long_array(offsets), SLICE)
    groups = (
        SlicedGroups(lit(True), long_array(offset_map)) if len(partitions) > 1 else None
    )
    return OrderedGroups(
        indexed_df.withColumn("position", position), [], ["position"], groups
    )
