"""Stateful streaming aggregation that emits a row for each key whose summary changed.

Spark's built-in streaming aggregations need a watermark to write to a file sink, but these jobs
must accept arbitrarily late data. ``aggregate_by_key`` therefore keeps one summary per key with
``applyInPandasWithState``. Its per-group overhead far exceeds the cost of merging a summary, so
keys are hashed into shards, with one group per shard. A micro-batch reads and writes only the
shards that contain its keys.

Each task pre-aggregates its rows by key before the shuffle, and summaries are bounded in size.
This prevents skew, even when a single phone number accounts for a third of all rows.
"""

import json
import operator
from collections.abc import Callable, Generator, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched, count
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    inline,
    isnotnull,
    to_json,
    when,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from inboxframe.distributed.shipping import ship_package

VERSION = "version"
OVERFLOW = "overflow"
MAX_COLLECTED_SETTING = "spark.inboxframe.maxGathered"
DEFAULT_MAX_COLLECTED = 4096
CHUNK_BYTES = 1 << 24
# State is keyed by shard, so a stream cannot resume from a checkpoint with a different shard count.
STATE_SHARDS = 1 << 15

_MERGE_FUNCTIONS = {"max": max, "min": min, "sum": operator.add, "list": operator.add}
_CHANGE_COLUMNS = pd.Index(["change"])

type Summary = dict[str, object]
type Rule = Callable[[Summary], None]
type State = str | bytes | None
type Update = Callable[
    [int, Iterator[pd.DataFrame], State], Generator[list[str], None, State]
]


@dataclass(frozen=True)
class StatefulStep:
    """An operation on sharded state, run with the stream's other steps by ``combine_steps``.

    ``update`` receives a ``shard`` ID, the micro-batch's ``rows`` for that shard, and its state.
    It yields lists of JSON change records with schema ``change_type`` and returns the new state,
    or None if unchanged. ``result`` builds a struct from a change record's fields, with nested
    structs flattened, or evaluates to null to drop the record.
    """

    rows: DataFrame
    state_column: str
    update: Update
    change_type: StructType
    result: Column


@dataclass(frozen=True)
class AggregateField:
    """The input expression and aggregation type of a summary field. Null inputs are ignored."""

    value: Column
    how: str
    limit: int | None = None


def max_field(column: Column) -> AggregateField:
    """Track the running maximum."""
    return AggregateField(column, "max")


def lowest(column: Column) -> AggregateField:
    """Track the running minimum."""
    return AggregateField(column, "min")


def total(column: Column) -> AggregateField:
    """Sum an integer column, or count the true values of a boolean column."""
    return AggregateField(column.cast("long"), "sum")


def latest(struct: Column, limit: int) -> AggregateField:
    """Keep the last ``limit`` structs, sorted by their fields in ascending order, nulls last."""
    return AggregateField(struct, "list", limit)


def sorted_list_field(column: Column) -> AggregateField:
    """Collect numeric values in ascending order. A summary can have at most one such field.

    When the list grows beyond ``MAX_COLLECTED_SETTING``, full blocks are permanently evicted from
    the summary and emitted as ``OVERFLOW``, which readers include in their results.
    """
    return AggregateField(column, "list")


def aggregate_by_key(
    df: DataFrame,
    key_cols: Sequence[str],
    fields: dict[str, AggregateField],
    trim: Rule | None = None,
    forget: Rule | None = None,
) -> DataFrame:
    """Emit ``key_cols``, an increasing ``VERSION`` and ``fields`` for each changed summary.

    ``trim`` prunes summary data that cannot affect the result, regardless of later rows. It also
    runs on partial aggregates. ``forget`` evicts data that is no longer needed once emitted.
    ``OVERFLOW`` rows carry the key but no version or summary fields. Supported values are numbers,
    strings and booleans. Null keys are grouped like any other key.
    """
    step = build_aggregation_step(df, key_cols, fields, trim, forget)
    return _apply_steps({"folded": step}).select(_members("folded", step))


def build_aggregation_step(
    df: DataFrame,
    key_cols: Sequence[str],
    fields: dict[str, AggregateField],
    trim: Rule | None = None,
    forget: Rule | None = None,
) -> StatefulStep:
    """Build the ``StatefulStep`` that implements ``aggregate_by_key``."""
    spark = df.sparkSession
    ship_package(spark)
    aggregator = _StateAggregator(
        {name: (field.how, field.limit) for name, field in fields.items()},
        int(spark.conf.get(MAX_COLLECTED_SETTING, str(DEFAULT_MAX_COLLECTED))),
        STATE_SHARDS,
        trim,
        forget,
    )
    value_cols = (field.value.alias(name) for name, field in fields.items())
    keyed_df = df.select(to_json(F.struct(*key_cols)).alias("_key"), *value_cols)
    summary_type = StructType()
    for column, field in zip(keyed_df.schema[1:], fields.values()):
        is_list = field.how == "list"
        summary_type.add(
            column.name, ArrayType(column.dataType) if is_list else column.dataType
        )
    change_type = StructType(
        [
            StructField("key", StructType([df.schema[name] for name in key_cols])),
            StructField(VERSION, LongType()),
            StructField("summary", summary_type),
            StructField(OVERFLOW, ArrayType(LongType())),
        ]
    )
    summaries = keyed_df.mapInArrow(
        aggregator.reduce_task, "shard long, key string, summary string"
    )
    result_struct = F.struct(*key_cols, VERSION, *fields, OVERFLOW)
    return StatefulStep(
        summaries, "summaries string", aggregator.update, change_type, result_struct
    )


def combine_steps(steps: dict[str, StatefulStep]) -> DataFrame:
    """Combine stateful steps into one stream, with a result column named after each step.

    Spark allows only one ``applyInPandasWithState`` per query, so all steps must share it.
    """
    df = _apply_steps(steps)
    for name, step in steps.items():
        flattened_df = df.select(*steps, *_members(name, step))
        df = flattened_df.withColumn(name, when(isnotnull(name), step.result)).select(
            *steps
        )
    return df.dropna("all")


def deduplicate_within_partitions(
    df: DataFrame, key_cols: Sequence[str], order_by: str | None = None
) -> DataFrame:
    """Apply best-effort map-side deduplication by key, which streaming ``dropDuplicates`` lacks."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            chunk = (
                chunk.sort_by(order_by, null_placement="at_start")
                if order_by
                else chunk
            )
            indexed_keys = chunk.select(key_cols).append_column(
                "_row", [np.arange(len(chunk))]
            )
            first_rows = indexed_keys.group_by(key_cols, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield from chunk.take(first_rows["_row_min"]).to_batches()

    ship_package(df.sparkSession)
    return df.mapInArrow(deduplicate_batches, df.schema)


def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine a task's record batches into Arrow tables of roughly ``CHUNK_BYTES`` each."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= CHUNK_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


@dataclass(frozen=True)
class _StateAggregator:
    """Executor-side logic for ``aggregate_by_key``. Summaries are shuffled and stored as JSON."""

    fields: dict[str, tuple[str, int | None]]
    max_gathered: int
    shards: int
    trim: Rule | None
    forget: Rule | None

    def reduce_task(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Pre-aggregate each chunk by key, spreading overflow over stateless (negative) shards."""
        overflow_salts = (
            f"{TaskContext.get().partitionId()} {index}" for index in count()
        )
        for chunk in iter_chunks(batches):
            rows = []
            for key, summary in self._summaries(chunk).items():
                for change in self._shrink(key, summary):
                    rows.append((-1 - self._shard(next(overflow_salts)), key, change))
                rows.append((self._shard(key), key, _serialize_summary(summary)))
            if rows:
                yield pa.record_batch(
                    list(zip(*rows)), names=["shard", "key", "summary"]
                )

    def update(
        self, shard: int, chunks: Iterator[pd.DataFrame], state: str | None
    ) -> Generator[list[str], None, str | None]:
        """Merge a micro-batch's summaries into the shard's ``{key: (version, summary)}`` state."""
        if shard < 0:
            yield from (chunk["summary"].tolist() for chunk in chunks)
            return None
        state_by_key = json.loads(state) if state else {}
        summaries, changes = {}, []
        for chunk in chunks:
            for key, summary_json in zip(
                chunk["key"].tolist(), chunk["summary"].tolist()
            ):
                if key not in summaries:
                    summaries[key] = self._empty()
                    if key in state_by_key:
                        self._merged(summaries[key], state_by_key[key][1])
                if overflow := self._shrink(
                    key, self._merged(summaries[key], summary_json)
                ):
                    yield overflow
        for key, summary in summaries.items():
            version, old_json = state_by_key.get(key, (0, "{}"))
            if (new_json := _serialize_summary(summary)) != old_json:
                changes.append(
                    f'{{"key":{key},"{VERSION}":{version + 1},"summary":{new_json}}}'
                )
                if self.forget:
                    self.forget(summary)
                    new_json = _serialize_summary(summary)
                state_by_key[key] = version + 1, new_json
        if not changes:
            return None
        yield changes
        return json.dumps(state_by_key)

    def _shard(self, key: str) -> int:
        return crc32(key.encode()) % self.shards

    def _empty(self) -> Summary:
        return {
            name: [] if agg_type == "list" else None
            for name, (agg_type, _) in self.fields.items()
        }

    def _summaries(self, chunk: pa.Table) -> dict[str, Summary]:
        scalar_aggs = [
            (name, agg_type)
            for name, (agg_type, _) in self.fields.items()
            if agg_type != "list"
        ]
        grouped = chunk.group_by("_key", use_threads=False).aggregate(scalar_aggs)
        summaries = {key: self._empty() for key in _values(grouped["_key"])}
        for name, (agg_type, _) in self.fields.items():
            if agg_type == "list":
                keys, items = chunk.select(["_key", name]).drop_null().columns
                for key, item in zip(_values(keys), _values(items)):
                    summaries[key][name].append(item)
            else:
                for summary, value in zip(
                    summaries.values(), _values(grouped[f"{name}_{agg_type}"])
                ):
                    summary[name] = value
        return summaries

    def _merged(self, summary: Summary, summary_json: str) -> Summary:
        for name, value in json.loads(summary_json).items():
            merge = _MERGE_FUNCTIONS[self.fields[name][0]]
            summary[name] = (
                value if summary[name] is None else merge(summary[name], value)
            )
        return summary

    def _shrink(self, key: str, summary: Summary) -> list[str]:
        """Enforce a summary's size limits in place and return change records for any overflow."""
        if self.trim:
            self.trim(summary)
        blocks = ()
        for name, (agg_type, limit) in self.fields.items():
            items = summary[name]
            if agg_type != "list" or not items:
                continue
            if limit is not None:
                summary[name] = _sort_structs(items)[max(len(items) - limit, 0) :]
            else:
                items.sort()
                num_evicted = (
                    max(len(items) - 1, 0) // self.max_gathered * self.max_gathered
                )
                blocks, summary[name] = (
                    batched(items[:num_evicted], self.max_gathered),
                    items[num_evicted:],
                )
        return [f'{{"key":{key},"{OVERFLOW}":{list(block)}}}' for block in blocks]


def _apply_steps(steps: dict[str, StatefulStep]) -> DataFrame:
    """Return one change column per step, interleaving the steps' shard IDs as grouping keys."""
    update_fns = [(name, step.update) for name, step in steps.items()]

    def process_group(
        group_key: tuple[int], chunks: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        shard, step_index = divmod(int(group_key[0]), len(update_fns))
        name, update_fn = update_fns[step_index]

        def iter_changes() -> Iterator[list[str]]:
            new_state = yield from update_fn(
                shard, chunks, state.get[step_index] if state.exists else None
            )
            if new_state is not None:
                state.update(
                    tuple(
                        new_state if i == step_index else None
                        for i in range(len(update_fns))
                    )
                )

        for changes in iter_changes():
            yield _frame([f'{{"{name}":{change}}}' for change in changes])

    inputs = (
        step.rows.withColumn(
            "shard", col("shard").cast("long") * len(steps) + step_index
        )
        for step_index, step in enumerate(steps.values())
    )
    serialized_df = (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), inputs)
        .groupBy("shard")
        .applyInPandasWithState(
            process_group,
            outputStructType="change string",
            stateStructType=", ".join(step.state_column for step in steps.values()),
            outputMode="append",
            timeoutConf=GroupStateTimeout.NoTimeout,
        )
    )
    schema = StructType(
        [StructField(name, step.change_type) for name, step in steps.items()]
    )
    return serialized_df.select(inline(array(from_json("change", schema))))


def _members(name: str, step: StatefulStep) -> list[str]:
    return [
        f"{name}.{field.name}{'.*' if isinstance(field.dataType, StructType) else ''}"
        for field in step.change_type
    ]


def _sort_structs(structs: list[dict]) -> list[dict]:
    """Sort by plain tuples, falling back to a much slower null-safe key if a comparison fails."""
    try:
        return sorted(structs, key=operator.itemgetter(*structs[0]))
    except TypeError:
        return sorted(structs, key=_nulls_last_key)


def _nulls_last_key(struct: dict) -> list[tuple]:
    return [(value is None, value) for value in struct.values()]


def _serialize_summary(summary: Summary) -> str:
    return json.dumps(
        {name: value for name, value in summary.items() if value not in (None, [])}
    )


def _frame(changes: list[str]) -> pd.DataFrame:
    return pd.DataFrame(
        np.array(changes, object), columns=_CHANGE_COLUMNS, dtype=object
    )


def _values(column: pa.ChunkedArray) -> list:
    """Convert an Arrow array to a list column-wise, which is much faster than ``to_pylist``."""
    non_null = column.drop_null()
    if pa.types.is_struct(column.type):
        field_names = column.type.names
        field_values = map(_values, non_null.flatten())
        values = [dict(zip(field_names, row)) for row in zip(*field_values)]
    else:
        values = non_null.to_numpy().tolist()
    if not column.null_count:
        return values
    value_iter = iter(values)
    return [
        next(value_iter) if is_valid else None
        for is_valid in _values(column.is_valid())
    ]
