"""Run NumPy and Arrow code in Spark's Python workers on size-limited batches of rows."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from inboxframe.distributed.shipping import ship_package

SLICE_BYTES = 1 << 21
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors and cap the Arrow batch size unless already configured.

    Batches default to 64 MB, and each Python operator buffers several, in and outside the JVM.
    """
    ship_package(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, SLICE_BYTES)


def map_column(
    df: DataFrame,
    column: str,
    func: Callable[[pa.Array], Sequence[pa.Array]],
    result_ddl: str,
    keep_input: bool = False,
) -> DataFrame:
    """Map a string or array column to the columns declared in ``result_ddl``.

    ``func`` receives about ``SLICE_BYTES`` of input per call. All other columns pass through,
    unless replaced by a result column of the same name.
    """
    prepare_workers(df.sparkSession)
    result_schema = StructType.fromDDL(result_ddl)
    dropped_names = (
        {*result_schema.names} if keep_input else {*result_schema.names, column}
    )
    passthrough_indices = [
        i for i, name in enumerate(df.columns) if name.lower() not in dropped_names
    ]
    schema = StructType([*(df.schema[i] for i in passthrough_indices), *result_schema])

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in slices(batches, column):
            columns = [*(chunk[i] for i in passthrough_indices), *func(chunk[column])]
            yield pa.record_batch(columns, names=schema.names)

    safe_names = (
        name if name == column else f"_aside_{i}" for i, name in enumerate(df.columns)
    )
    return df.toDF(*safe_names).mapInArrow(map_batches, schema)


def slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``SLICE_BYTES`` of data in ``column``."""
    for batch in batches:
        for start, end in split_ranges_by_size(
            _value_sizes(batch[column]), SLICE_BYTES
        ):
            yield batch[start:end]


def split_ranges_by_size(
    sizes: np.ndarray, target_size: int
) -> Iterator[tuple[int, int]]:
    """Split items into contiguous ranges that overshoot ``target_size`` by less than their last item."""
    return find_runs((np.cumsum(sizes, dtype=np.int64) - sizes) // target_size)


def find_runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Return the start and exclusive end of each run of equal values."""
    return pairwise([*np.flatnonzero(run_start_mask(values)).tolist(), len(values)])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets, treating nulls as empty."""
    binary = pc.fill_null(texts.cast(pa.binary()), b"")
    _, offsets, data = binary.buffers()
    bounds = np.frombuffer(offsets, np.int32)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array without copying the data. Inverse of ``flatten_to_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def iter_utf8_bytes(texts: pa.Array) -> Iterator[bytes]:
    """Iterate over the texts as UTF-8 bytes, treating nulls as empty."""
    data, offsets = flatten_to_bytes(texts)
    return (data[start:end].tobytes() for start, end in pairwise(offsets.tolist()))


def _value_sizes(values: pa.Array) -> np.ndarray:
    if pa.types.is_list(values.type):
        return np.diff(values.offsets.to_numpy()) * values.type.value_type.byte_width
    return pc.fill_null(pc.binary_length(values), 0).to_numpy()
