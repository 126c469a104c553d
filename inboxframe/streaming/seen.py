"""Streaming deduplication against previously seen keys and the keys of a much larger table.

``dropDuplicates`` needs a shuffled row and a state row for each key in the table, which take
several times the size of the key itself. Here keys are hashed into shards, and each shard's keys
are shuffled and stored together as one byte string. Full keys are stored, so there are no false
positives. A micro-batch reads only the shards its keys hash to, and rewrites those with new keys.
"""

import json
import math
from collections.abc import Generator, Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, pmod, struct, to_json, xxhash64

from inboxframe.distributed.shipping import ship_package
from inboxframe.streaming.state import (
    StatefulStep,
    iter_chunks,
    deduplicate_within_partitions,
)

KEY_BUNDLE_SCHEMA = "shard int, keys binary"
# State is keyed by shard, so a stream cannot resume from its checkpoint if this value changes.
NUM_KEY_SHARDS = 1 << 13

# Safe delimiters, because neither byte occurs in valid UTF-8.
_FIELD_TERMINATOR = b"\xfe"
_KEY_SEPARATOR = b"\xff"


def bundle_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Pack the keys of ``df`` into ``KEY_BUNDLE_SCHEMA`` rows, many per row, without a shuffle."""
    ship_package(df.sparkSession)
    return df.select(_single_key_bundle_columns(key_columns)).mapInArrow(
        _bundle_keys_by_shard, KEY_BUNDLE_SCHEMA
    )


def build_dedup_step(
    df: DataFrame, key_columns: Sequence[str], first_by: str, known_keys: DataFrame
) -> StatefulStep:
    """Build a deduplication step that emits one row per key.

    From the first micro-batch containing a key, it keeps the row with the lowest numeric
    ``first_by`` value. Keys in ``known_keys``, a stream of ``bundle_keys`` rows, count as seen from
    the start of their micro-batch. Key columns must be non-null strings. Other columns must be
    numbers, strings or booleans.
    """
    row_struct = struct(*df.columns)
    candidates = deduplicate_within_partitions(df, key_columns, first_by).select(
        *_single_key_bundle_columns(key_columns), to_json(row_struct).alias("row")
    )
    sharded = candidates.unionByName(
        known_keys.select("shard", "keys"), allowMissingColumns=True
    )
    return StatefulStep(
        sharded,
        "keys binary",
        partial(_deduplicate_shard, first_by),
        df.schema,
        row_struct,
    )


def _single_key_bundle_columns(key_columns: Sequence[str]) -> list[Column]:
    binary_columns = (col(name).cast("binary") for name in key_columns)
    encoded_key = concat(
        *(
            part
            for column in binary_columns
            for part in (column, lit(_FIELD_TERMINATOR))
        )
    )
    return [
        pmod(xxhash64(*key_columns), NUM_KEY_SHARDS).cast("int").alias("shard"),
        encoded_key.alias("keys"),
    ]


def _bundle_keys_by_shard(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit one row per shard and chunk. Keys are deduplicated so a hot key cannot skew a shard."""
    for chunk in iter_chunks(batches):
        distinct_keys = chunk.group_by(chunk.column_names, use_threads=False).aggregate(
            []
        )
        sorted_keys = distinct_keys.sort_by("shard")
        shards, start_offsets = np.unique(
            sorted_keys["shard"].to_numpy(), return_index=True
        )
        offsets = np.append(start_offsets, len(sorted_keys))
        keys_by_shard = pa.ListArray.from_arrays(
            offsets, sorted_keys["keys"].combine_chunks()
        )
        yield pa.record_batch(
            {"shard": shards, "keys": pc.binary_join(keys_by_shard, _KEY_SEPARATOR)}
        )


def _deduplicate_shard(
    first_by: str, shard: int, chunks: Iterator[pd.DataFrame], state: bytes | None
) -> Generator[list[str], None, bytes | None]:
    """Add a micro-batch's keys to a shard's state, and emit the first row for each unseen key."""

    def get_sort_key(row: str) -> float:
        return json.loads(row).get(first_by, math.inf)

    seen_keys = set(bytes(state).split(_KEY_SEPARATOR)) if state else set()
    initial_key_count = len(seen_keys)
    first_row_by_key = {}
    for chunk in chunks:
        for keys, row in zip(chunk["keys"].tolist(), chunk["row"].tolist()):
            if isinstance(row, str):
                first_row_by_key[keys] = (
                    min(first_row_by_key[keys], row, key=get_sort_key)
                    if keys in first_row_by_key
                    else row
                )
            else:
                seen_keys.update(keys.split(_KEY_SEPARATOR))
    if new_rows := [
        row for key, row in first_row_by_key.items() if key not in seen_keys
    ]:
        yield new_rows
    seen_keys.update(first_row_by_key)
    return (
        _KEY_SEPARATOR.join(seen_keys) if len(seen_keys) > initial_key_count else None
    )
